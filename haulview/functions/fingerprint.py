"""Row fingerprints for change detection."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from haulview.functions.columns import quoted

_DIGEST_LENGTH = 64


def encode_row(schema: StructType) -> Column:
    """Encode scalar columns as a compact string that uniquely identifies the row's values.

    The encoding is a JSON array of the values cast to strings. Quoting keeps column boundaries
    unambiguous and distinguishes null from every other value. Strings at least as long as a
    SHA-256 hex digest are replaced by their digest to avoid copying long histories.
    """

    def encode_field(field: StructField) -> str:
        name = quoted(field.name)
        if isinstance(field.dataType, StringType):
            return f"if(octet_length({name}) < {_DIGEST_LENGTH}, {name}, sha2({name}, 256))"
        return f"CAST({name} AS STRING)"

    return F.expr(f"to_json(array({', '.join(map(encode_field, schema))}))")


def row_hash(schema: StructType) -> Column:
    """Return the MD5 digest of the ``encode_row`` output as 32 lowercase hex digits."""
    return F.md5(encode_row(schema))


def column_changes(old_col: str, new_col: str, field_names: Sequence[str]) -> Column:
    """Diff two struct columns, returning an array with one element per changed field, in order.

    Each element has ``column_name``, ``filled`` (old value is null) and ``cleared`` (new is null).
    """

    def build_diff_sql(name: str) -> str:
        old = f"{quoted(old_col)}.{quoted(name)}"
        new = f"{quoted(new_col)}.{quoted(name)}"
        struct_args = f"'column_name', {name!r}, 'filled', {old} IS NULL, 'cleared', {new} IS NULL"
        return f"if({old} <=> {new}, NULL, named_struct({struct_args}))"

    return F.expr(
        f"array_compact(array({', '.join(map(build_diff_sql, field_names))}))"
    )
