"""Build and parse `<kind>:<id>` node keys for graphs with multiple node types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.functions import ColumnOrName


def node(kind: str, identifier: ColumnOrName) -> Column:
    """Build a node key, or return null if the identifier is null."""
    return F.concat(F.lit(f"{kind}:"), identifier)


def node_kind(node_key: ColumnOrName) -> Column:
    """Extract the kind from a node key."""
    return F.substring_index(node_key, ":", 1)


def node_id(node_key: ColumnOrName) -> Column:
    """Extract the identifier, which may itself contain colons, from a node key."""
    return F.substr(node_key, F.instr(node_key, ":") + 1)
