"""Explicit schemas for the raw tables and marts, used instead of schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pegflow.functions.amounts import AMOUNT_TYPE, WHOLE_NUMBER_TYPE

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE, INSTANT = DateType(), TimestampType()


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_numeric_columns(schema: StructType) -> list[str]:
    """Return the names of the numeric columns."""
    return [field.name for field in schema if isinstance(field.dataType, NumericType)]


_REGISTRY_COLUMNS = dict(
    contract_address=TEXT,
    asset_name=TEXT,
    asset_symbol=TEXT,
    asset_type=TEXT,
    chain=TEXT,
    issuer=TEXT,
    decimals=LONG,
)

RAW_SCHEMAS = {
    "token_transfers": build_schema(
        transaction_hash=TEXT,
        event_index=LONG,
        block_number=LONG,
        block_timestamp=INSTANT,
        address=TEXT,
        from_address=TEXT,
        to_address=TEXT,
        quantity=TEXT,
        ingested_at=INSTANT,
    ),
    "chain_transactions": build_schema(
        transaction_hash=TEXT,
        block_number=LONG,
        block_timestamp=INSTANT,
        from_address=TEXT,
        to_address=TEXT,
        value=TEXT,
        ingested_at=INSTANT,
    ),
    "chain_receipts": build_schema(
        transaction_hash=TEXT,
        block_number=LONG,
        gas_used=LONG,
        effective_gas_price=LONG,
        status=LONG,
        ingested_at=INSTANT,
    ),
    "chain_blocks": build_schema(
        block_number=LONG, block_timestamp=INSTANT, base_fee_per_gas=LONG
    ),
    "chain_accounts": build_schema(address=TEXT, is_contract=FLAG, ingested_at=INSTANT),
    "monitored_assets": build_schema(**_REGISTRY_COLUMNS),
    "registry_edits": build_schema(
        edit_id=LONG, edited_at=INSTANT, edit_kind=TEXT, **_REGISTRY_COLUMNS
    ),
    "wallet_labels": build_schema(address=TEXT, category=TEXT, labeled_at=INSTANT),
    "report_uploads": build_schema(
        file_id=LONG, upload_id=LONG, file_name=TEXT, csv_text=TEXT
    ),
}

REGISTRY_TABLE = "monitored_assets"
NETWORK_MART = "daily_network_activity"
FLOWS_MART = "stablecoin_daily_flows"
SHARE_MART = "stablecoin_network_share"
WALLETS_MART = "stablecoin_wallet_activity"

MART_SCHEMAS = {
    NETWORK_MART: build_schema(
        block_date=DATE,
        block_count=LONG,
        transaction_count=LONG,
        active_senders=LONG,
        active_receivers=LONG,
        successful_transaction_count=LONG,
        total_gas_used=WHOLE_NUMBER_TYPE,
        total_gas_paid_eth=AMOUNT_TYPE,
        avg_base_fee_gwei=DOUBLE,
    ),
    FLOWS_MART: build_schema(
        block_date=DATE,
        asset_name=TEXT,
        asset_symbol=TEXT,
        issuer=TEXT,
        transfer_count=LONG,
        transaction_count=LONG,
        active_wallet_count=LONG,
        quantity_transferred=AMOUNT_TYPE,
        minted_quantity=AMOUNT_TYPE,
        burned_quantity=AMOUNT_TYPE,
        net_issuance=AMOUNT_TYPE,
        mint_event_count=LONG,
        burn_event_count=LONG,
    ),
    SHARE_MART: build_schema(
        block_date=DATE,
        stablecoin_transfer_count=LONG,
        stablecoin_transaction_count=LONG,
        stablecoin_active_wallet_count=LONG,
        stablecoin_quantity_transferred=AMOUNT_TYPE,
        network_transaction_count=LONG,
        share_of_network_transactions=DOUBLE,
    ),
    WALLETS_MART: build_schema(
        asset_name=TEXT,
        asset_symbol=TEXT,
        issuer=TEXT,
        wallet_address=TEXT,
        first_seen_at=INSTANT,
        last_seen_at=INSTANT,
        transaction_count=LONG,
        gross_inflow=AMOUNT_TYPE,
        gross_outflow=AMOUNT_TYPE,
        net_flow=AMOUNT_TYPE,
        active_days=LONG,
        is_contract=FLAG,
    ),
}

# Assets need a composite key because several contracts can share a symbol.
ASSET_KEY = ["asset_name", "asset_symbol", "issuer"]
FLOWS_KEY = ["block_date", *ASSET_KEY]
WALLETS_KEY = [*ASSET_KEY, "wallet_address"]
TRANSACTION_KEY = ["block_number", "transaction_hash"]
