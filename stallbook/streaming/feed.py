"""Consume the trade event stream, deduplicate it by mail id, and update the live views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from stallbook.operators.events import ARRIVAL_ORDER, with_rejection_reason
from stallbook.operators.frames import union_all
from stallbook.plans.booking import quarantine
from stallbook.schemas import EVENT_REJECTS
from stallbook.sources.store import Store
from stallbook.streaming.runner import start_stream
from stallbook.streaming.views import LiveView


def start_event_stream(
    events: DataFrame, store: Store, views: Sequence[LiveView], every: str | None = None
) -> StreamingQuery:
    """Apply the first valid event of each mail id to ``views``, and quarantine invalid events.

    The streaming state holds the count of valid events per mail id. An id is new if all of its
    events are in the current batch. Unlike ``dropDuplicates``, a count is partially aggregated
    before the shuffle, so a heavily duplicated mail causes no skew, and the event selected within
    a batch is deterministic. There is no watermark, since trades may arrive arbitrarily late.
    """
    stream_name = "+".join(sorted(view.result.name for view in views))
    owner_marks = {f"fed:{view.result.name}": stream_name for view in views}
    if any(
        store.snapshot().marks.get(key, stream_name) != stream_name
        for key in owner_marks
    ):
        raise ValueError(
            "Another stream feeds one of these tables; events would count twice."
        )

    events = with_rejection_reason(events)
    valid_counts = (
        events.filter(isnull("reason"))
        .groupBy("mail_id")
        .agg(count("*").alias("copies"))
    )

    def commit_batch(batch: DataFrame, marks: dict) -> None:
        snapshot = store.snapshot()
        valid_events = batch.filter(isnull("reason"))
        snapshot.commit(
            *(
                change
                for view in views
                for change in view.changes(snapshot, valid_events)
            ),
            quarantine(snapshot, EVENT_REJECTS, batch.filter(isnotnull("reason"))),
            marks=marks | owner_marks,
        )

    stream = union_all([events, valid_counts])
    return start_stream(
        stream_name,
        stream,
        store,
        commit_batch,
        reduce=_deduplicate_with_rejects,
        every=every,
    )


def _deduplicate_with_rejects(batch: DataFrame) -> DataFrame:
    """Return one row per new mail id and one per invalid event, in a single pass over the batch."""
    event = struct(*(name for name in batch.columns if name != "copies"))
    invalid_event_id = when(isnotnull("reason"), col("event_id"))
    return (
        batch.groupBy("mail_id", invalid_event_id)
        .agg(
            min_by(event, when(isnull("copies"), struct(*ARRIVAL_ORDER))).alias(
                "first"
            ),
            (count("event_id") == F.max("copies")).alias("is_new"),
        )
        .filter(col("is_new") | isnotnull("first.reason"))
        .select("first.*")
    )
