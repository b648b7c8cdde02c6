"""Builders for small Parquet test ledgers. All assets, addresses and malformed values are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal, localcontext
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pegflow.functions.addresses import ZERO_ADDRESS
from pegflow.sources.schemas import MART_SCHEMAS, RAW_SCHEMAS

_id_counter = count(1)


def address(number: int) -> str:
    return f"0xab{number:038x}"


def march_timestamp(day: float) -> datetime:
    """Return midnight UTC on ``day`` of March 2025. Fractions add a time of day; out-of-range days roll over."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days=day - 1)


def make_asset(
    contract: str, symbol: str, decimals: int | None, **columns: object
) -> dict:
    defaults = {
        "asset_name": f"{symbol} coin",
        "issuer": f"{symbol} bank",
        "asset_type": "ERC20",
        "chain": "Main",
    }
    return {
        "contract_address": contract,
        "asset_symbol": symbol,
        "decimals": decimals,
        **defaults,
        **columns,
    }


SIX_PLACES = address(9001)
EIGHTEEN_PLACES = address(9002)
UNMONITORED = address(9003)
DEFAULT_REGISTRY = [
    make_asset(SIX_PLACES, "ORVD", 6),
    make_asset(EIGHTEEN_PLACES.upper(), "qlrs", 18),
]


def make_transfer(
    sender: str | None,
    receiver: str | None,
    token_amount: object = 1,
    day: float = 10,
    **columns: object,
) -> dict:
    """Build a transfer of the 18-decimal asset in its own transaction, with no ingestion delay.

    Values in ``columns`` override these defaults.
    """
    transfer_id = next(_id_counter)
    timestamp = columns.get("block_timestamp", march_timestamp(day))
    with localcontext(prec=60):
        quantity = str(int(Decimal(str(token_amount)).scaleb(18)))
    return {
        "transaction_hash": f"0x{transfer_id:064x}",
        "event_index": 0,
        "block_number": transfer_id,
        "block_timestamp": timestamp,
        "address": EIGHTEEN_PLACES,
        "from_address": sender,
        "to_address": receiver,
        "quantity": quantity,
        "ingested_at": timestamp,
        **columns,
    }


def append_raw_file(source: Path | str, table: str, records: list[dict]) -> None:
    """Append ``records`` to a raw table as a new Parquet file."""
    table_dir = Path(source, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(RAW_SCHEMAS[table]))
    pq.write_table(arrow_table, table_dir / f"part-{next(_id_counter):06d}.parquet")


def write_ledger(source_dir: Path, **tables: list[dict]) -> str:
    """Write the raw tables and return the source path. The registry defaults to two assets, other tables to empty."""
    tables.setdefault("monitored_assets", DEFAULT_REGISTRY)
    for name in RAW_SCHEMAS:
        records = tables.get(name, [])
        append_raw_file(source_dir, name, records[::2])
        append_raw_file(source_dir, name, records[1::2])
    return str(source_dir)


def make_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random tables from small value pools, so ties, duplicates, nulls and boundary timestamps are common.

    The data is skewed: one wallet sends a third of the transfers. Hashes recur across blocks and days.
    """
    rng = random.Random(seed)
    choice = rng.choice
    wallets = [address(number) for number in range(1, 25)]
    edge_case_addresses = [
        ZERO_ADDRESS,
        ZERO_ADDRESS,
        wallets[1] + " ",
        wallets[2][:9],
        wallets[3].upper(),
    ]
    hashes = [f"0x{number:063x}f" for number in range(150)]
    hashes += [tx_hash.upper() for tx_hash in hashes[:5]]

    def random_address() -> str:
        return choice(wallets + edge_case_addresses)

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.06 else value

    def random_timestamp() -> datetime:
        day = choice(
            [-20, -10, -2, 0, 1, 1, 2, 3, 7, 8, 9, 10, 11, 12, 19, 20, 28, 29, 31, 33]
        )
        return march_timestamp(day) + choice(
            [
                timedelta(hours=rng.randrange(24)),
                timedelta(0),
                timedelta(microseconds=-1),
            ]
        )

    def random_delay() -> timedelta:
        return timedelta(
            seconds=choice(
                [0, 1.5, -0.5, 3600, 3600.9, 3601, 86_400, 7 * 86_400, 12 * 86_400]
            )
        )

    def with_duplicates(records: list[dict]) -> list[dict]:
        duplicates = [dict(record) for record in rng.sample(records, len(records) // 8)]
        for record in duplicates[::2]:
            if "ingested_at" in record:
                record["ingested_at"] += random_delay()
        return rng.sample(records + duplicates, len(records) + len(duplicates))

    block_by_hash = {
        tx_hash: (rng.randrange(40) * 30_000, random_timestamp()) for tx_hash in hashes
    }

    def random_tx_fields() -> dict:
        tx_hash = choice(hashes)
        block, timestamp = block_by_hash[
            tx_hash if rng.random() < 0.85 else choice(hashes)
        ]
        return {
            "transaction_hash": tx_hash,
            "block_number": block,
            "block_timestamp": timestamp,
            "ingested_at": timestamp + random_delay(),
        }

    registry = [
        *DEFAULT_REGISTRY,
        make_asset(SIX_PLACES.upper(), "TWIN", 8, issuer="ORVD bank"),
        make_asset(address(9004), "Orvd", 18, asset_name=None, issuer=None),
        make_asset(
            address(9005),
            "NODP",
            None,
            asset_name=' Spaced, "quoted"\nname ',
            chain=None,
        ),
        make_asset(address(9006), "FINE", 24, issuer=""),
        make_asset(
            address(9007), "ØRE", 12, asset_name="Øre \U0001fa99", issuer="back\\slash"
        ),
        make_asset(address(9008), "IDLE", 0),
    ]
    tokens = (
        [SIX_PLACES] * 3
        + [EIGHTEEN_PLACES] * 6
        + [address(number) for number in range(9003, 9008)]
    )

    def random_quantity(token: str) -> str | None:
        if rng.random() < 0.1:
            return choice(
                [
                    None,
                    "",
                    "n/a",
                    "-5",
                    "1.5",
                    " 7",
                    "7\n",
                    "0x1f",
                    "1e3",
                    "٣",
                    "9" * 39,
                    "0",
                    "0" * 38,
                ]
            )
        whole_tokens = choice([1, 19, 20, 95, 100, 10_000, 50_000, 100_000, 2_000_000])
        return str(
            whole_tokens * 10 ** (6 if token == SIX_PLACES else 18)
            + choice([0, 0, 0, 1, -1])
        )

    transfers = [
        {
            **random_tx_fields(),
            "event_index": rng.randrange(3),
            "address": maybe_null(choice([token, token.upper()])),
            "from_address": (
                wallets[0] if rng.random() < 1 / 3 else maybe_null(random_address())
            ),
            "to_address": (
                wallets[0] if rng.random() < 1 / 4 else maybe_null(random_address())
            ),
            "quantity": random_quantity(token),
        }
        for token in rng.choices(tokens, k=900)
    ]
    transactions = [
        {
            **(tx_fields := random_tx_fields()),
            "transaction_hash": maybe_null(tx_fields["transaction_hash"]),
            "from_address": choice([wallets[0], random_address()]),
            "to_address": maybe_null(random_address()),
            "value": random_quantity(EIGHTEEN_PLACES),
        }
        for _ in range(160)
    ]
    for transaction in transactions[:60]:
        tx_fields = {
            name: transaction[name]
            for name in ("block_number", "block_timestamp", "ingested_at")
        }
        transaction["transaction_hash"] = tx_fields["transaction_hash"] = (
            f"0x{rng.getrandbits(256):064x}"
        )
        for token in rng.choices(tokens, k=choice([2, 2, 3])):
            counterparties = rng.sample(
                [transaction["from_address"], random_address()], 2
            )
            transfers.append(
                make_transfer(
                    *counterparties,
                    address=token,
                    quantity=random_quantity(token),
                    **tx_fields,
                )
            )
    receipts = [
        {
            **(tx_fields := random_tx_fields()),
            "transaction_hash": maybe_null(tx_fields["transaction_hash"]),
            "gas_used": maybe_null(choice([0, 21_000, 30_000_000])),
            "effective_gas_price": maybe_null(choice([1, 12_345_678_901, 2**62])),
            "status": maybe_null(choice([0, 1, 1, 2])),
        }
        for _ in range(160)
    ]
    blocks = [
        {
            "block_number": number * 30_000,
            "block_timestamp": random_timestamp(),
            "base_fee_per_gas": maybe_null(choice([7, 2**62])),
        }
        for number in range(30)
    ]
    accounts = [
        {
            "address": random_address(),
            "is_contract": choice([True, False, False, None]),
            "ingested_at": random_timestamp(),
        }
        for _ in range(35)
    ]
    categories = [
        "exchange",
        " Exchange ",
        "BRIDGE",
        "individual",
        "Individual",
        "\tprotocol",
        "",
        "  ",
        None,
    ]
    labels = [
        {
            "address": random_address(),
            "category": choice(categories),
            "labeled_at": choice(
                [march_timestamp(-5), march_timestamp(1), march_timestamp(9)]
            ),
        }
        for _ in range(20)
    ]
    edits = [
        {
            "edit_id": edit_id,
            "edited_at": choice([march_timestamp(5), march_timestamp(6)]),
            "edit_kind": choice(
                ["upsert", "upsert", "upsert", "remove", "Remove", "pause"]
            ),
            **make_asset(
                choice([token, token.upper()]),
                maybe_null(choice(["ORVD", "new"])),
                choice([12, 18, 19, None]),
            ),
        }
        for edit_id, token in enumerate(rng.choices(tokens[-7:], k=10))
    ]
    return {
        "monitored_assets": registry,
        "token_transfers": with_duplicates(transfers),
        "chain_transactions": with_duplicates(transactions),
        "chain_receipts": with_duplicates(receipts),
        "chain_blocks": with_duplicates(blocks),
        "chain_accounts": with_duplicates(accounts),
        "wallet_labels": with_duplicates(labels),
        "registry_edits": edits,
        "report_uploads": [
            _make_adversarial_upload(rng, file_id) for file_id in range(90)
        ],
    }


def _make_adversarial_upload(rng: random.Random, file_id: int) -> dict:
    mart = rng.choice(list(MART_SCHEMAS))
    columns = [*MART_SCHEMAS[mart].names, "notes", "asset_symbol"]
    header = [
        rng.choice([name, f'"{name}"'])
        for name in rng.sample(columns, rng.randint(4, len(columns)))
    ]
    cell_values = [
        *(
            "",
            "12",
            " 12 ",
            "-1.5e3",
            "+.5",
            "7.",
            "1 2",
            "NaN",
            "Infinity",
            "1d",
            "0x10",
            '"1,204.5"',
            '"8"',
            '""',
        ),
        *("2024-02-29", "2023-02-29", "2024-2-9", " 2024-03-01", "2024"),
        *("TRUE", "1", "yes", " true", '"say ""hi"", ok"'),
    ]
    valid_dates = [f"2024-05-{day:02d}" for day in range(1, 12)] * 5

    def random_csv_line() -> str:
        row = [
            rng.choice(
                cell_values + valid_dates if "block_date" in name else cell_values
            )
            for name in [*header, "surplus"]
        ]
        return ",".join(row[: len(header) + rng.randint(-2, 1)])

    lines = [random_csv_line() for _ in range(rng.choice([0, 1, 3, 14, 14, 14, 14]))]
    csv_text = rng.choice(["\n", "\r\n"]).join(
        ["", ",".join(header), "", *lines, *lines[:1]]
    ) + rng.choice(["", "\n"])
    file_name = rng.choice([f"{mart}.csv"] * 8 + [f"{mart}.CSV", f" {mart}.csv"])
    content = rng.choice([csv_text] * 9 + [None, ""])
    return {
        "file_id": file_id,
        "upload_id": rng.randrange(7),
        "file_name": file_name,
        "csv_text": content,
    }
