"""Landed CSV files as a stream: new files become typed records as they arrive, exactly once.

Each micro-batch goes through the incremental ingester, whose ledger names the files that were
taken. A micro-batch that is replayed after a stop finds its files there and adds nothing; one that
stopped half way is taken again as a whole. The stream must deliver files in order of arrival for
the first file of a name to be the one kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlens.plans.ingest import IncrementalIngester


def start_landed_csv(
    landed: DataFrame, state_root: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of deliveries (file_id, file_name, landed_at, content) into ``state_root``.

    Stops when it has caught up, or looks for new files every ``interval`` if one is given. Read the
    records with ``IncrementalIngester(spark, state_root).records()``.
    """

    def ingest(batch: DataFrame, _: int) -> None:
        IncrementalIngester(batch.sparkSession, state_root).run(batch)

    writer = landed.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()
