"""Tests for archive fixity checks, using synthetic pages and deliberately corrupted replicas."""

import gzip
import shutil
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from chatmart.llm.fixity import (
    audit_replicas,
    build_merkle_trees,
    find_differing_leaves,
)
from chatmart.llm.warc import index_archives, read_pages, write_archives
from tests.llm.corpus import prose
from tests.support import make_df, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)

ROWS = [
    *((n, f"https://example.org/{n}", f"<p>{prose(n, 50)}</p>") for n in range(150)),
    (None, None, None),
    (200, "", ""),
    *[(201, "https://example.org/é\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n")]
    * 2,
    (202, "https://example.org/long", prose(202, 100_000)),
]


@pytest.fixture(scope="module")
def primary(tmp_path_factory):
    return tmp_path_factory.mktemp("archives") / "with space"


@pytest.fixture(scope="module")
def index(spark, primary):
    pages_df = (
        make_df(spark, PAGES_SCHEMA, ROWS)
        .coalesce(2)
        .withColumns(dict.fromkeys(("archive", "serial"), F.lit("extra")))
    )
    return write_archives(pages_df, str(primary), CAPTURED_AT, archive_bytes=10_000)


@pytest.fixture
def replica(index, primary, tmp_path):
    return shutil.copytree(primary, tmp_path / "replica")


def corrupt_archive_entry(folder, entry):
    data = bytearray((folder / entry.archive).read_bytes())
    data[entry.offset + entry.length // 2] ^= 1
    (folder / entry.archive).write_bytes(data)


def test_archives_are_standard_warc_and_pages_round_trip(spark, index, primary):
    assert collect_rows(read_pages(index, str(primary))) == Counter(
        (n, url, html or "") for n, url, html in ROWS
    )
    (entry,) = index.filter("page_id = 7").collect()
    record = gzip.decompress(
        (primary / entry.archive).read_bytes()[entry.offset :][: entry.length]
    )
    header, _, block = record.partition(b"\r\n\r\n")
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"WARC-Date: 2024-05-06T07:08:09Z" in header and header.endswith(
        b"Content-Length: %d" % (len(block) - 4)
    )

    index_columns = ("archive", "ordinal", "offset", "length", "is_last", "page_id")
    assert collect_rows(
        index_archives(spark, str(primary)), *index_columns
    ) == collect_rows(index, *index_columns)


def test_identical_replicas_have_no_findings(index, primary, replica):
    assert audit_replicas(index, str(primary), str(replica)).collect() == []


def test_audit_reports_each_corruption_type_on_affected_copy(
    index, primary, replica, tmp_path
):
    entries = sorted(index.collect(), key=lambda entry: entry[:2])
    archive_names = [
        name
        for name, num_records in Counter(entry.archive for entry in entries).items()
        if num_records > 9
    ]
    corrupted, truncated, missing, extended = (
        [entry for entry in entries if entry.archive == name]
        for name in archive_names[:4]
    )
    primary_copy = shutil.copytree(
        primary, tmp_path / "ours", ignore=shutil.ignore_patterns(missing[0].archive)
    )
    corrupt_archive_entry(primary_copy, corrupted[0])
    corrupt_archive_entry(replica, corrupted[8])
    (replica / truncated[0].archive).write_bytes(
        (primary / truncated[0].archive).read_bytes()[: truncated[-2].offset + 9]
    )
    (replica / extended[0].archive).write_bytes(
        (primary / extended[0].archive).read_bytes() + b"junk"
    )

    duplicated_index_df = index.union(index).withColumn("size", F.lit("extra"))
    findings_df = audit_replicas(
        duplicated_index_df, str(primary_copy), str(replica), fanout=3
    )
    expected = [
        (corrupted[0], "corrupt", "readable"),
        (corrupted[8], "readable", "corrupt"),
        (truncated[-2], "readable", "truncated"),
        (truncated[-1], "readable", "missing"),
        (extended[-1], "readable", "extended"),
        *((entry, "missing", "readable") for entry in missing),
    ]
    actual = collect_rows(
        findings_df, "archive", "offset", "page_id", "primary_state", "replica_state"
    )
    assert actual == Counter(
        (entry.archive, entry.offset, entry.page_id, *states)
        for entry, *states in expected
    )


def test_merkle_diff_skips_subtrees_with_matching_digests(
    index, primary, replica, tmp_path
):
    (entry,) = index.filter("page_id = 7").collect()
    corrupt_archive_entry(replica, entry)
    primary_trees_df = build_merkle_trees(
        index, str(primary), str(tmp_path / "ours"), 4
    )
    replica_trees_df = build_merkle_trees(
        index, str(replica), str(tmp_path / "theirs"), 4
    )
    in_other_subtree = (F.col("archive") != entry.archive) | F.expr(
        f"node div 4 != {entry.ordinal // 4}"
    )
    is_pruned_leaf = (F.col("level") == 0) & in_other_subtree
    tampered_trees_df = replica_trees_df.withColumn(
        "digest", F.when(is_pruned_leaf, F.lit(b"x")).otherwise(F.col("digest"))
    )
    assert collect_rows(
        find_differing_leaves(primary_trees_df, tampered_trees_df, 4)
    ) == {(entry.archive, entry.ordinal): 1}


def test_empty_input_produces_no_archives_or_findings(spark, tmp_path):
    index = write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path), CAPTURED_AT)
    assert not list(tmp_path.iterdir())
    assert audit_replicas(index, str(tmp_path), str(tmp_path)).collect() == []
