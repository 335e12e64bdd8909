"""Declared table schemas and the column order of the commitments view."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
WEI = T.DecimalType(38, 0)

# Columns every event table ends with: where and when the log was emitted on
# the commit chain, and when it reached the landing area.
LOG_TAIL = [
    T.StructField("block_number", _L, False),
    T.StructField("log_index", _I, False),
    T.StructField("transaction_hash", _S, False),
    T.StructField("timestamp", _L, False),
    T.StructField("landed_at", T.TimestampType(), False),
]

UNOPENED = T.StructType(
    [
        T.StructField("commitmentIndex", _S, False),
        T.StructField("committer", _S, False),
        T.StructField("commitmentDigest", _S, False),
        T.StructField("commitmentSignature", _S, False),
        T.StructField("dispatchTimestamp", _L, False),
        *LOG_TAIL,
    ]
)

OPENED = T.StructType(
    [
        T.StructField("commitmentIndex", _S, False),
        T.StructField("bidder", _S, False),
        T.StructField("committer", _S, False),
        T.StructField("bid", WEI, False),
        T.StructField("blockNumber", _L, False),
        T.StructField("bidHash", _S, False),
        T.StructField("decayStartTimeStamp", _L, False),
        T.StructField("decayEndTimeStamp", _L, False),
        T.StructField("dispatchTimestamp", _L, False),
        T.StructField("txnHash", _S, False),
        T.StructField("revertingTxHashes", _S, True),
        T.StructField("commitmentSignature", _S, False),
        T.StructField("bidSignature", _S, False),
        T.StructField("sharedSecretKey", _S, False),
        *LOG_TAIL,
    ]
)

PROCESSED = T.StructType(
    [
        T.StructField("commitmentIndex", _S, False),
        T.StructField("isSlash", T.BooleanType(), False),
        *LOG_TAIL,
    ]
)

NEW_L1_BLOCK = T.StructType(
    [
        T.StructField("blockNumber", _L, False),
        T.StructField("winner", _S, False),
        T.StructField("window", _L, False),
        *LOG_TAIL,
    ]
)

L1_TRANSACTION = T.StructType(
    [
        T.StructField("hash", _S, False),
        T.StructField("block_number", _L, False),
        T.StructField("extra_data", _S, True),
        T.StructField("to", _S, True),
        T.StructField("from", _S, False),
        T.StructField("nonce", _L, False),
        T.StructField("type", _L, False),
        T.StructField("block_hash", _S, False),
        T.StructField("timestamp", _L, False),
        T.StructField("base_fee_per_gas", _L, False),
        T.StructField("gas_used_block", _L, False),
        T.StructField("parent_beacon_block_root", _S, False),
        T.StructField("max_priority_fee_per_gas", _L, True),
        T.StructField("max_fee_per_gas", _L, True),
        T.StructField("effective_gas_price", _L, False),
        T.StructField("gas_used", _L, False),
    ]
)

# L1 transactions as they land: a row with ``removed`` withdraws every copy of its hash in its block.
L1_LANDING = T.StructType(
    [*L1_TRANSACTION, T.StructField("removed", T.BooleanType()), T.StructField("landed_at", T.TimestampType())]
)

CHAIN_TRANSACTION = T.StructType(
    [
        T.StructField("hash", _S, False),
        T.StructField("block_number", _L, False),
        T.StructField("block_hash", _S, False),
        T.StructField("timestamp", _L, False),
        T.StructField("from", _S, False),
        T.StructField("to", _S, False),
        T.StructField("nonce", _L, False),
        T.StructField("gas_used", _L, False),
        T.StructField("effective_gas_price", _L, False),
    ]
)

# Stored table names and their declared schemas.
EVENT_SCHEMAS = {
    "unopenedcommitmentstored": UNOPENED,
    "openedcommitmentstored": OPENED,
    "commitmentprocessed": PROCESSED,
    "newl1block": NEW_L1_BLOCK,
}
TABLE_SCHEMAS = {
    **EVENT_SCHEMAS,
    "l1_chain_txs": L1_TRANSACTION,
    "l1_transactions": L1_TRANSACTION,
    "chain_transactions": CHAIN_TRANSACTION,
}
EVENT_TABLES = list(EVENT_SCHEMAS)
STAGE_TABLES = ["unopenedcommitmentstored", "openedcommitmentstored", "commitmentprocessed"]
STORED_TABLES = list(TABLE_SCHEMAS)
TABLE_SCHEMAS["l1_landings"] = L1_LANDING

# L1 block-level fields: equal for every transaction of one block.
L1_BLOCK_FIELDS = [
    "extra_data",
    "block_hash",
    "timestamp",
    "base_fee_per_gas",
    "gas_used_block",
    "parent_beacon_block_root",
]

# The commitments view, 37 columns in this order.
VIEW_COLUMNS = [
    "commitmentIndex",
    "committer",
    "commitmentDigest",
    "bidder",
    "isSlash",
    "commitmentSignature",
    "bid",
    "inc_block_number",
    "bidHash",
    "decayStartTimeStamp",
    "decayEndTimeStamp",
    "txnHash",
    "revertingTxHashes",
    "bidSignature",
    "sharedSecretKey",
    "block_number",
    "block_number_l1",
    "extra_data_l1",
    "to_l1",
    "from_l1",
    "nonce_l1",
    "type_l1",
    "block_hash_l1",
    "timestamp_l1",
    "base_fee_per_gas_l1",
    "gas_used_block_l1",
    "parent_beacon_block_root",
    "max_priority_fee_per_gas_l1",
    "max_fee_per_gas_l1",
    "effective_gas_price_l1",
    "gas_used_l1",
    "date",
    "bid_eth",
    "decayed_bid_eth",
    "dispatch_range",
    "decay_multiplier",
    "builder_graffiti",
]

# View columns that may be null under the row contract.
VIEW_NULLABLE = {"revertingTxHashes", "extra_data_l1"}
