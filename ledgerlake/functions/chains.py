"""Chain families, namespaces and label normalisation as column expressions."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chain ids whose nodes speak the ZKsync dialect; every other id is Ethereum-style.
ZKSYNC_CHAIN_IDS = (232, 320, 324, 325, 388, 1217, 1345, 2741, 2904, 9075, 9637, 50104, 61166, 543210)

ETHEREUM = "ethereum"
ZKSYNC = "zksync"


def family_of(chain_id: Column, extra_zksync: tuple[int, ...] = ()) -> Column:
    """Schema family chosen by chain id alone; unknown ids default to Ethereum."""
    ids = list(ZKSYNC_CHAIN_IDS) + list(extra_zksync)
    return F.when(chain_id.isin(ids), F.lit(ZKSYNC)).otherwise(F.lit(ETHEREUM))


def is_zksync(chain_id: Column, extra_zksync: tuple[int, ...] = ()) -> Column:
    return chain_id.isin(list(ZKSYNC_CHAIN_IDS) + list(extra_zksync))


def namespace_of(chain_name: Column) -> Column:
    """Storage namespace of a chain: its name with every '-' replaced by '_'."""
    return F.translate(chain_name, "-", "_")


def normalize_dataset_name(name: Column) -> Column:
    """Requested table names compare trimmed and in lower case."""
    return F.lower(F.trim(name))


@dataclass(frozen=True)
class Family:
    """A schema family: the chain ids that use it and the extra header columns it adds.

    ``extra_block_keys`` lists (payload key, column, kind) with kind ``long``
    (hex quantity below 2^63), ``text`` (copied as is) or ``texts`` (a list of
    texts, copied in order). ``tx_types`` are
    transaction types of its own, priced by ``gasPrice``, and ``extra_tx_keys``
    the columns it adds to transactions, with kind ``text``, ``boolean`` or
    ``uint256`` (exact base-10 text of a hex quantity). Existing families
    are never changed by adding one; a chain id belongs to the first family
    in a list that names it, and to Ethereum when none does.
    """

    name: str
    chain_ids: tuple[int, ...]
    extra_block_keys: tuple[tuple[str, str, str], ...] = ()
    tx_types: tuple[int, ...] = ()
    extra_tx_keys: tuple[tuple[str, str, str], ...] = ()


BUILT_IN_FAMILIES = (
    Family(ZKSYNC, ZKSYNC_CHAIN_IDS, (("l1BatchNumber", "l1_batch_number", "long"),
                                      ("l1BatchTimestamp", "l1_batch_timestamp", "long"))),
)


# Rollups whose deposits from the base chain are transactions of type 126.
OP = Family("op", (10, 8453), (("mixHash", "mix_hash", "text"), ("uncles", "uncles", "texts")), tx_types=(126,), extra_tx_keys=(
    ("sourceHash", "source_hash", "text"), ("mint", "mint", "uint256"), ("isSystemTx", "is_system_tx", "boolean")))


def with_chain_ids(family: Family, ids: tuple[int, ...]) -> Family:
    """The same family with more chain ids."""
    return replace(family, chain_ids=tuple(dict.fromkeys(family.chain_ids + tuple(ids))))


def family_column(chain_id: Column, families: tuple[Family, ...] = BUILT_IN_FAMILIES) -> Column:
    """Family name of each chain id under ``families``; Ethereum by default."""
    expr = None
    for fam in families:
        cond = chain_id.isin(list(fam.chain_ids))
        expr = F.when(cond, F.lit(fam.name)) if expr is None else expr.when(cond, F.lit(fam.name))
    return F.lit(ETHEREUM) if expr is None else expr.otherwise(F.lit(ETHEREUM))
