"""Compact binary encoding of addresses and hashes, for shuffles and stored state.

Spark's default codecs cannot compress hex digits, so hex keys take twice the space of their raw bytes. The encoding is
lossless: two strings are equal if and only if their packed forms are, regardless of case, length or characters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    octet_length,
    substr,
    substring,
    unhex,
    when,
)

from pegflow.functions import as_column

_HEX, _VERBATIM = b"\x00", b"\x01"


def pack_hex(text: Column | str) -> Column:
    """Pack ``0x``-prefixed lowercase hex at two digits per byte. Other strings are stored verbatim; nulls stay null."""
    text = as_column(text)
    is_hex = text.rlike(r"\A0x[0-9a-f]*\z") & (octet_length(text) % 2 == 0)
    raw_bytes = unhex(substr(text, lit(3)))
    return when(is_hex, concat(lit(_HEX), raw_bytes)).otherwise(
        concat(lit(_VERBATIM), text.cast("binary"))
    )


def unpack_hex(key: Column | str) -> Column:
    """Decode a packed key back to its original string."""
    tag = substring(key, 1, 1)
    payload = substr(as_column(key), lit(2))
    return when(tag == lit(_HEX), concat(lit("0x"), lower(F.hex(payload)))).otherwise(
        payload.cast("string")
    )


def pack_columns(df: DataFrame, *col_names: str) -> DataFrame:
    return df.withColumns({name: pack_hex(name) for name in col_names})


def unpack_columns(df: DataFrame, *col_names: str) -> DataFrame:
    return df.withColumns({name: unpack_hex(name) for name in col_names})
