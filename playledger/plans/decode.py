"""The decode job: parse raw snapshots into the two record tables used by the reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from playledger.schemas import MEDIA, VISITORS
from playledger.session import require
from playledger.sources import snapshots
from playledger.sources.tables import table_path, write_tables
from playledger.sources.workspace import stage

logger = logging.getLogger(__name__)

RECORD_TABLES = {MEDIA: "media_records", VISITORS: "visitor_records"}
UNREADABLE_FILES_TABLE = "unreadable_files"


def decode(
    snapshots_df: DataFrame,
    data_dir: str,
    projection: snapshots.FieldProjection | None = None,
) -> dict[str, int]:
    """Decode snapshots, overwrite the record tables in ``data_dir`` and return their row counts.

    ``snapshots_df`` holds snapshots with parsed file names, as returned by ``RawZone.snapshots``.
    Each visitor record gets a ``record_id`` that is unique within this run. Unreadable snapshots are
    quarantined in a third table.
    """
    require(parts=snapshots_df, data_dir=data_dir)
    projection = projection or snapshots.FieldProjection(snapshots.ALL_FIELDS)
    decoded_df = stage(snapshots.decode(snapshots_df, projection), "decoded")
    record_id = monotonically_increasing_id().alias("record_id")
    visitors_df = snapshots.select_decoded_records(decoded_df, VISITORS)
    tables = {
        RECORD_TABLES[MEDIA]: snapshots.select_decoded_records(decoded_df, MEDIA),
        RECORD_TABLES[VISITORS]: visitors_df.select(record_id, "*"),
        UNREADABLE_FILES_TABLE: snapshots.unreadable(decoded_df),
    }
    row_counts = write_tables(tables, lambda name: table_path(data_dir, name))
    logger.info("decoding into %s wrote these rows: %s", data_dir, row_counts)
    return row_counts
