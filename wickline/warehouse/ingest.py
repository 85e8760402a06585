"""Ingest responses from the landing zone into the raw logs."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.analytics.candles import map_symbols
from wickline.analytics.quotes import METADATA_JOIN_KEY, enrich_prices
from wickline.session import run_concurrently
from wickline.sources.landing import ProcessedFileTracker
from wickline.sources.logs import CommitLog, RawLog, BatchCommit
from wickline.sources.payloads import (
    Landing,
    parse_klines,
    parse_metadata,
    parse_sentiment,
    parse_spot,
)
from wickline.warehouse.store import Warehouse

logger = logging.getLogger(__name__)


def append_quotes(
    warehouse: Warehouse, batch_id: str, spot: DataFrame, metadata: DataFrame
) -> BatchCommit:
    """Append spot quotes, enriched with metadata from the same run regardless of which batch it arrives in.

    Metadata is parsed once into its own log, concurrently with the run index lookup. Only batches that share a run
    with this one are read.
    """
    price_log = warehouse.raw_prices
    metadata_log = warehouse.raw_metadata
    run_index = warehouse.run_batches
    index_commits = CommitLog(warehouse.spark, warehouse.root, "run_batches")
    if batch_id in index_commits.batches():
        return price_log.receipt(batch_id)
    # A failed attempt may have appended responses without indexing their runs.
    unindexed_ids = metadata_log.ledger.batches() - index_commits.batches()
    sources = [(batch_id, spot), (batch_id, metadata)]
    sources += [
        (pending_id, raw_log.read([pending_id]))
        for pending_id in unindexed_ids
        for raw_log in (price_log, metadata_log)
    ]

    def lookup_and_index_runs() -> set[str]:
        entry_dfs = (
            df.select("run_id", "fetched_at", F.lit(pending_id).alias("place"))
            for pending_id, df in sources
        )
        index_entries = reduce(DataFrame.union, entry_dfs)
        related_ids = run_index.places_of(index_entries)
        run_index.add(index_entries)
        return related_ids

    related_ids, _ = run_concurrently(
        warehouse.spark,
        lookup_and_index_runs,
        lambda: metadata_log.append(batch_id, metadata, parse_metadata),
    )
    pending_ids = {batch_id, *unindexed_ids}
    run_metadata = metadata_log.read(pending_ids | related_ids)
    commit = price_log.append(
        batch_id, spot, parse_spot, lambda quotes: enrich_prices(quotes, run_metadata)
    )
    if earlier_ids := (pending_ids | related_ids) - {batch_id}:
        late_keys = (
            price_log.read(earlier_ids)
            .select(*METADATA_JOIN_KEY)
            .distinct()
            .intersect(metadata_log.read(pending_ids).select(*METADATA_JOIN_KEY))
        )
        warehouse.late_names.upsert(enrich_prices(late_keys, run_metadata))
    for pending_id in (*unindexed_ids - {batch_id}, batch_id):
        index_commits.record(pending_id)
    return _log_batch_commit(price_log, batch_id, commit)


def append_candles(
    warehouse: Warehouse, batch_id: str, klines: DataFrame, symbol_map: DataFrame
) -> BatchCommit:
    """Append candles from kline responses for any number of trading pairs."""
    raw_log = warehouse.raw_ohlcv
    commit = raw_log.append(
        batch_id, klines, parse_klines, lambda candles: map_symbols(candles, symbol_map)
    )
    return _log_batch_commit(raw_log, batch_id, commit)


def append_sentiment(
    warehouse: Warehouse, batch_id: str, responses: DataFrame
) -> BatchCommit:
    """Append the latest reading from each sentiment response."""
    raw_log = warehouse.raw_sentiment
    return _log_batch_commit(
        raw_log, batch_id, raw_log.append(batch_id, responses, parse_sentiment)
    )


def append_landing(
    warehouse: Warehouse, batch_id: str, landing: Landing, symbol_map: DataFrame
) -> None:
    """Append all feeds concurrently."""
    run_concurrently(
        warehouse.spark,
        lambda: append_quotes(warehouse, batch_id, landing.spot, landing.metadata),
        lambda: append_candles(warehouse, batch_id, landing.kline, symbol_map),
        lambda: append_sentiment(warehouse, batch_id, landing.sentiment),
    )


def append_new_files(
    warehouse: Warehouse, batch_id: str, landing_dir: str, symbol_map: DataFrame
) -> None:
    """Append unprocessed landing files without opening those already processed."""
    tracker = ProcessedFileTracker(warehouse.spark, warehouse.root)
    new_files = tracker.find_new(landing_dir)
    # A feed already committed by an earlier attempt of this batch is skipped, so its files stay unprocessed.
    ingested_files = [
        file
        for table in new_files
        if not warehouse.log_of(table).receipt(batch_id)
        for file in new_files[table]
    ]
    append_landing(warehouse, batch_id, tracker.read(new_files), symbol_map)
    tracker.record(batch_id, ingested_files)


def _log_batch_commit(
    raw_log: RawLog, batch_id: str, commit: BatchCommit
) -> BatchCommit:
    logger.info(
        "%s, batch %s: %d rows; dropped %d responses and %d single records",
        raw_log.name,
        batch_id,
        commit.rows,
        commit.dropped_payloads,
        commit.dropped_records,
    )
    return commit
