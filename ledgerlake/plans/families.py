"""Schema families beyond the built-in ones: more chain ids, or new families with extra columns.

A family is data (``chains.Family``), not code: its chain ids and the payload
keys its extra header columns come from. Extending never changes an existing
family's columns; a chain named by the chains metadata as a known family joins
that family's id list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import chains, hexnum
from ledgerlake.operators.blocks import family_columns
from ledgerlake.operators.fetches import BLOCK_KEY, latest_payload
from ledgerlake.operators.transactions import extra_columns
from ledgerlake.plans.tables import ChainTables
from ledgerlake.plans.updates import store_tables
from ledgerlake.session import scratch_folder
from ledgerlake.sinks.store import Store
from ledgerlake.sources.archives import read_table


def families_from_metadata(spark: SparkSession, base_dir: str,
                           families: tuple[chains.Family, ...] = chains.BUILT_IN_FAMILIES) -> tuple[chains.Family, ...]:
    """``families`` with every chain that the chains metadata assigns to one of them added to its ids.

    The chains table is a handful of metadata rows, read on the driver.
    """
    rows = read_table(spark, base_dir, "chains").where(F.col("family").isNotNull()).collect()
    out = []
    for fam in families:
        ids = tuple(r["chain_id"] for r in rows if r["family"].strip().lower() == fam.name)
        out.append(chains.with_chain_ids(fam, ids))
    return tuple(out)


def family_extra_columns(raw_blocks: DataFrame, families: tuple[chains.Family, ...]) -> DataFrame:
    """Per chosen block: its family and the family's extra header columns as a text map.

    The payload is parsed once with a schema of just the extra keys of all
    families; each block keeps only its own family's columns. Quantities
    that are not valid hex give null values.
    """
    keys = sorted({k for fam in families for k, _, _ in fam.extra_block_keys})
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys])
    chosen = latest_payload(raw_blocks, BLOCK_KEY)
    df = chosen.select("chain_id", "block_number", F.from_json("payload", schema).alias("p"),
                       chains.family_column(F.col("chain_id"), families).alias("family"))
    entries = []
    for fam in families:
        for key, column, kind in fam.extra_block_keys:
            raw = F.col(f"p.{key}")
            value = hexnum.hex_to_long(raw).cast("string") if kind == "long" else raw
            entries.append(F.when(F.col("family") == fam.name, F.struct(F.lit(column).alias("k"), value.alias("v"))))
    extra = (F.map_from_entries(F.filter(F.array(*entries), lambda e: e.isNotNull())) if entries
             else F.create_map().cast("map<string,string>"))
    return df.select("chain_id", "block_number", "family", extra.alias("extra"))


def extend_chain_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Family and extra columns of every chosen block, with families extended from the chains metadata."""
    fams = families_from_metadata(spark, base_dir)
    return family_extra_columns(read_table(spark, base_dir, "raw_blocks"), fams)


def write_family_transactions(spark: SparkSession, base_dir: str, family: chains.Family, path: str) -> DataFrame:
    """Build the transactions of a family's chains, own types and columns included, into a table partitioned by day.

    Rejected transactions go beside it, to ``<path>_rejects``. Returns the stored table.
    """
    t = ChainTables(spark, base_dir, families=(family,))
    ours = F.col("chain_id").isin(*family.chain_ids)
    t.rejects_of("transactions").where(ours).write.parquet(f"{path}_rejects")
    rows = t.transactions.where(ours)
    rows.write.partitionBy("block_date").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def build_op_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions of the OP chains, deposits included, with the columns that deposits add."""
    stored = write_family_transactions(spark, base_dir, chains.OP, f"{scratch_folder(spark, 'op')}/transactions")
    return stored.select("chain_id", "block_number", "block_date", "tx_hash", "tx_type", "status", "from_address", "to_address", "value",
                         "gas_price", "max_fee_per_gas", "gas_used", *extra_columns((chains.OP,)))


def widen_table(store: Store, table: str, family: chains.Family) -> None:
    """Gives a stored blocks table the header columns of ``family``, filled for every stored block.

    The values come from the payload keys that were stored with the blocks, so
    no fetch is read again. Readers see the table with all the new columns or none.
    """
    before = store.version()
    new = [column for _, column, _ in family.extra_block_keys if column not in before.schemas[table].names]
    if not new:
        return
    rows = store.read(before, table, source=True).drop("file")
    wide = rows.withColumns({name: value for name, value in family_columns(rows, (family,)).items() if name in new})
    store.commit(before, store.write(table, wide), {f.file for f in before.of(table)}, {table: wide.drop("fetched_block").schema})
    store.remove_replaced()


def widen_stored_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads half of the OP chains' blocks before their family is known, widens the stored tables, and loads the rest with it."""
    store = Store(spark, scratch_folder(spark, "families"))
    tables = {chain: f"chain_{chain}_blocks" for chain in chains.OP.chain_ids}
    fetched = read_table(spark, base_dir, "raw_blocks").select("chain_id", "block_number").distinct()

    def load(rows: DataFrame, half: int) -> None:
        blocks = {table: rows.where((F.col("chain_id") == chain) & (F.col("block_number") % 2 == half)) for chain, table in tables.items()}
        store_tables(store, blocks, fetched.where(F.col("block_number") % 2 == half))

    load(ChainTables(spark, base_dir).sourced("blocks"), 0)
    for table in tables.values():
        widen_table(store, table, chains.OP)
    load(ChainTables(spark, base_dir, families=(chains.OP,)).sourced("blocks"), 1)
    version = store.version()
    stored = [store.read(version, table).select("chain_id", "block_number", "block_date", "block_hash", "mix_hash", "uncles") for table in tables.values()]
    return stored[0].unionByName(stored[1])
