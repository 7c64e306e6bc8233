"""Reporting and maintenance for records quarantined by earlier runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.integrity import get_known_keys
from tillhouse.plans import rejects
from tillhouse.queries.workspace import SNAPSHOT_TIME, create_isolated_lake
from tillhouse.retail import ORDER_ITEMS
from tillhouse.sources.dataset import Dataset


def quarantine_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize rejected records by table, day and reason.

    Counts total records, distinct business keys (which retries do not inflate), records without a
    key, and records with malformed JSON. Each record belongs to exactly one group.
    """
    return rejects.summarize(Dataset(spark, sf_dir).table("quarantine_lines"))


def quarantine_redrive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reprocess quarantined items against the stored tables and return each record's outcome.

    An orphaned item can be loaded once its product and order exist. Its latest version is then
    merged and reported as recovered, unless the item has been stored in the meantime. Records that
    still fail are written to a new quarantine.
    """
    dataset = Dataset(spark, sf_dir)
    lake = create_isolated_lake(dataset, ORDER_ITEMS)
    parents = {
        fk: get_known_keys(fk.column, dataset.stored(parent))
        for fk, parent in ORDER_ITEMS.foreign_keys.items()
    }
    quarantined = dataset.table("quarantine_lines")
    outcomes = rejects.redrive(
        lake, ORDER_ITEMS, quarantined, parents, SNAPSHOT_TIME, lake.quarantine_folder
    )
    return outcomes.select("entry_id", "id", "order_id", "product_id", "outcome")


def quarantine_retention(
    spark: SparkSession,
    sf_dir: str,
    now: datetime = SNAPSHOT_TIME,
    days: float = rejects.QUARANTINE_RETENTION_DAYS,
) -> DataFrame:
    """Write records within the retention period (30 days by default) to a new quarantine and return them.

    Records with an unparseable rejection timestamp are retained because their age is unknown. The
    old quarantine is left for the operator to remove.
    """
    dataset = Dataset(spark, sf_dir)
    return rejects.apply_retention(
        dataset.table("quarantine_lines"),
        now,
        create_isolated_lake(dataset).quarantine_folder,
        days,
    )


def reject_review_sample(
    spark: SparkSession, sf_dir: str, size: int = 50, seed: int = 1
) -> DataFrame:
    """Return a reproducible uniform sample of each table's quarantined records.

    Samples ``size`` records per table, or all of them if there are fewer. The same ``seed`` selects
    the same records, so multiple reviewers can inspect the same sample.
    """
    return rejects.sample(Dataset(spark, sf_dir).table("quarantine_lines"), size, seed)
