"""Keyed pseudonymization that is deterministic for a given secret and opaque without it."""

import hmac

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from haulview.functions.columns import ColumnOrName, as_column


def pseudonym(col: ColumnOrName, secret: str) -> Column:
    """Return the hex HMAC-SHA-256 of a column cast to string, preserving nulls.

    This uses a UDF because built-in functions would embed the secret as a literal in the query
    plan, and query plans are logged.
    """
    key = secret.encode()

    def pseudonymize_batch(batch: pa.Array) -> pa.Array:
        encoded = batch.cast(pa.binary()).dictionary_encode()
        digests = [
            hmac.digest(key, value, "sha256").hex()
            for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(digests, pa.string()).take(encoded.indices)

    return F.arrow_udf(pseudonymize_batch, "string")(as_column(col).cast("string"))
