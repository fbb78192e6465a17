"""A star-schema warehouse for team-chat exports, built with native Spark operators."""

import logging

__version__ = "0.2.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
