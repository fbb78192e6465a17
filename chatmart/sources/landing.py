"""Read and write landing directories, which store chat API responses as JSON Lines files.

A landing directory holds one export, with a subdirectory per endpoint, in one of two formats.

Wrapped (`endpoint=history/`): each line is an envelope with the raw response text and its request
metadata, so the metadata is preserved even if the response is truncated or is not JSON:

    {"fetch_seq": 7, "folder": "history", "request_id": "C1", "body": "{\\"ok\\": true}"}

Unwrapped (`history/`): each line is the response itself. Its `fetch_seq` and its `channel_id` or
`member_id` come from extra response fields or from `key=value` partition directories.

Strict loads also need the remaining request parameters, `oldest` and `latest` or `page_no`. In both
formats these are extra fields of the response.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from chatmart import files
from chatmart.schemas import LANDED_LINES, Endpoint, to_ddl
from chatmart.sources.tables import create_empty_df, write_table

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Variants accept any JSON type, so these fields only fail to parse on malformed JSON.
_STATUS = {"ok": "variant", "error": "variant"}


def _line_id_sql(source_col: str) -> str:
    return f"coalesce(STRING(fetch_seq), concat_ws('#', {source_col}, sha2(coalesce(body, ''), 256))) AS line_id"


def with_line_id(lines: DataFrame) -> DataFrame:
    """Add `line_id` if missing: `fetch_seq`, falling back to `folder` plus a hash of the body.

    Lines read from files already have an ID, whose fallback uses the file path instead.
    """
    return (
        lines
        if "line_id" in lines.columns
        else lines.selectExpr("*", _line_id_sql("folder"))
    )


def write_landing_lines(
    lines: DataFrame, landing_dir: str, *partition_cols: str
) -> None:
    """Append wrapped lines to a landing directory, partitioned by `partition_cols` and then by endpoint."""
    lines = lines.selectExpr(
        *LANDED_LINES.columns, *partition_cols, "folder AS endpoint"
    )
    write_table(
        lines, landing_dir, "append", "json", partition_by=[*partition_cols, "endpoint"]
    )


def read_wrapped_lines(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Recursively read the wrapped lines under a path.

    If an envelope is malformed, the raw line becomes the body and the endpoint comes from the file path.
    """
    schema = f"{to_ddl(LANDED_LINES.columns)}, raw string"
    # The body is a single JSON string and may exceed the parser's default length limit.
    reader = reader.option("maxStringLen", 2**31 - 1)
    lines = reader.json(
        path, schema, columnNameOfCorruptRecord="raw", recursiveFileLookup=True
    )
    return lines.selectExpr(
        "fetch_seq",
        "coalesce(folder, regexp_extract(_metadata.file_path, '.*/endpoint=([^/]+)/')) AS folder",
        "request_id",
        "coalesce(body, raw) AS body",
        "_metadata.file_path",
    ).selectExpr(*LANDED_LINES.columns, _line_id_sql("file_path"))


def _read_unwrapped_lines(
    spark: SparkSession, path: str, endpoint: Endpoint
) -> DataFrame:
    lines = spark.read.text(path).filter("trim(value) != ''")

    def request_field_sql(name: str | None, dtype: str) -> str:
        if name is None:
            return f"CAST(NULL AS {dtype})"
        source = (
            name if name in lines.columns else f"get_json_object(value, '$.{name}')"
        )
        return f"try_cast({source} AS {dtype})"

    return lines.selectExpr(
        f"{request_field_sql('fetch_seq', 'bigint')} AS fetch_seq",
        f"'{endpoint.name}' AS folder",
        f"{request_field_sql(endpoint.subject, 'string')} AS request_id",
        "value AS body",
        "_metadata.file_path",
    ).selectExpr(*LANDED_LINES.columns, _line_id_sql("file_path"))


def read_lines(spark: SparkSession, landing_dir: str, endpoint: Endpoint) -> DataFrame:
    """Read an endpoint's landed lines in both formats. The result is empty if the export never called it."""
    if not files.exists(spark, landing_dir):
        raise FileNotFoundError(f"there is no landing folder at {landing_dir}")
    wrapped_path = files.join(landing_dir, f"endpoint={endpoint.name}")
    unwrapped_path = files.join(landing_dir, endpoint.name)
    lines = with_line_id(create_empty_df(spark, LANDED_LINES.columns))
    if files.exists(spark, wrapped_path):
        lines = lines.unionByName(read_wrapped_lines(spark.read, wrapped_path))
    if files.exists(spark, unwrapped_path):
        lines = lines.unionByName(
            _read_unwrapped_lines(spark, unwrapped_path, endpoint)
        )
    return lines


def _with_json_struct(
    lines: DataFrame, output_col: str, json_expr: str, fields: Mapping[str, str]
) -> DataFrame:
    """Parse `json_expr` into a struct column; null unless it is exactly one JSON object matching `fields`."""
    # Spark's parser stops after the first value. To detect trailing content, wrap the input in an array
    # and require a sentinel right after it. The sentinel is the input's hash, so the input cannot contain it.
    envelope = F.from_json(
        F.expr(
            f"""concat('{{"found":[', {json_expr}, ',{{"ok":', xxhash64({json_expr}), '}}]}}')"""
        ),
        f"found array<struct<{to_ddl(fields)}>>, corrupt string",
        {**_STRICT_JSON, "columnNameOfCorruptRecord": "corrupt"},
    )
    # `inline` blocks predicate pushdown, so the JSON is parsed once rather than again in each filter.
    has_sentinel = f"to_json(get(found, 1).ok) = STRING(xxhash64({json_expr}))"
    return lines.select("*", F.inline(F.array(envelope))).selectExpr(
        *lines.columns,
        f"IF(corrupt IS NULL AND {has_sentinel}, get(found, 0), NULL) AS {output_col}",
    )


def _validation_exprs(status_col: str) -> list[str]:
    """Build SQL for `ok`, `error` and `reason` from a `_STATUS` struct, which is null if parsing failed."""
    is_ok = f"to_json({status_col}.ok) <=> 'true'"
    return [
        f"IF({status_col} IS NULL, NULL, {is_ok}) AS ok",
        f"IF(schema_of_variant({status_col}.error) = 'STRING', CAST({status_col}.error AS STRING), NULL) AS error",
        f"CASE WHEN {status_col} IS NULL THEN 'unreadable' WHEN NOT {is_ok} THEN 'not_ok' END AS reason",
    ]


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the validation columns: `ok`, the API's `error`, and the failure `reason`.

    A line is `unreadable` (with `ok` null) unless its body is exactly one well-formed JSON
    object, and `not_ok` unless that object's `ok` is the JSON value true.
    """
    return _with_json_struct(lines, "head", "body", _STATUS).selectExpr(
        *lines.columns, *_validation_exprs("head")
    )


def _validate_and_parse(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add the same columns as `validate_lines` and parse `fields` into a `payload` struct.

    Bodies that match the schema are validated and parsed in one pass. Only the rest are reparsed:
    first to check their syntax and then, if well-formed, to recover as many fields as possible.
    """

    def typed_sql(names: Mapping[str, str]) -> str:
        return "struct({})".format(", ".join(f"typed.`{name}`" for name in names))

    typed_df = _with_json_struct(lines, "typed", "body", {**_STATUS, **fields})
    reparsed_df = _with_json_struct(
        typed_df, "loose", "IF(typed IS NULL, body, NULL)", _STATUS
    )
    fallback = F.from_json(
        F.expr("IF(loose IS NULL, NULL, body)"), to_ddl(fields), _STRICT_JSON
    )
    return reparsed_df.select(
        *lines.columns,
        F.expr(f"IF(typed IS NULL, loose, {typed_sql(_STATUS)}) AS head"),
        F.explode(
            F.array(
                F.when(F.expr("typed IS NULL"), fallback).otherwise(
                    F.expr(typed_sql(fields))
                )
            )
        ).alias("payload"),
    ).selectExpr(*lines.columns, *_validation_exprs("head"), "payload")


def parse_pages(
    lines: DataFrame, endpoint: Endpoint, export_id: int = 0, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse an endpoint's lines into pages with its declared schema plus `line_id`.

    An invalid line becomes a failed page with no payload, and its `error` defaults to the failure
    reason. A line without a `fetch_seq` also fails, since it cannot be ordered or deduplicated.
    Fields of the wrong JSON type are null, as is any request metadata the line does not record,
    such as the fetch time. `carry` selects extra SQL expressions over the line and validation columns.
    """
    fields = {
        name: dtype
        for name, dtype in {**endpoint.request, **endpoint.body}.items()
        if name != endpoint.subject
    }
    column_exprs = {
        **{name: f"IF(ok, payload.`{name}`, NULL)" for name in fields},
        "fetch_seq": "fetch_seq",
        "export_id": str(export_id),
        "ok": "IF(ok, fetch_seq IS NOT NULL, ok)",
        "error": "coalesce(error, reason, IF(fetch_seq IS NULL, 'no_fetch_seq', NULL))",
        endpoint.subject: "request_id",
    }
    return _validate_and_parse(with_line_id(lines), fields).selectExpr(
        *(
            f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in endpoint.pages.columns.items()
        ),
        "line_id",
        *carry,
    )


def endpoint_pages(lines: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Filter batch or streaming lines to one endpoint and parse them into pages."""
    return parse_pages(lines.filter(f"folder = '{endpoint.name}'"), endpoint)


def read_pages(spark: SparkSession, landing_dir: str, endpoint: Endpoint) -> DataFrame:
    """Read and parse all landed responses for an endpoint, including failed ones."""
    return parse_pages(read_lines(spark, landing_dir, endpoint), endpoint)
