"""Predicates on lowercase ledger addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from pegflow.functions import as_column

ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"


def is_wallet(address: Column | str) -> Column:
    """Check that the address is neither null nor the zero address. Never returns null."""
    address = as_column(address)
    return address.isNotNull() & (address != ZERO_ADDRESS)


def wallet_or_null(address: Column | str) -> Column:
    """Return the address if it is a wallet, otherwise null, which distinct counts and sketches ignore."""
    return when(is_wallet(address), as_column(address))


def is_well_formed(address: Column | str) -> Column:
    """Check that the address is ``0x`` followed by 40 hex digits. Never returns null."""
    address = as_column(address)
    return address.isNotNull() & address.rlike(r"\A0x[0-9a-f]{40}\z")


def is_mint() -> Column:
    """Check whether a transfer is from the zero address. A transfer can be both a mint and a burn."""
    return col("from_address") == ZERO_ADDRESS


def is_burn() -> Column:
    """Check whether a transfer is to the zero address."""
    return col("to_address") == ZERO_ADDRESS
