"""Sources of raw shop responses: the live REST API or a table of stored responses.

A listing is one endpoint of one store. It uses offset pagination with 100 records per page, and
each page reports the listing's ``total``.
"""

import time
import urllib.error
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.operators.frames import create_literal_df, lower_case_columns, union_all
from starmart.operators.repeat import repeat_rows
from starmart.sources.pages import (
    HTTP_OK,
    LISTING_KEY,
    PAGE_KEY,
    PAGE_SIZE,
    RECORD_TYPES,
    RESPONSE_COLUMNS,
    outline_pages,
)
from starmart.storage.files import MissingDataError
from starmart.storage.scratch import materialize

PageResponse = tuple[int | None, str | None]
PageFetcher = Callable[[str, int, int], PageResponse]


class PageSource(ABC):
    """Base class for sources that provide the raw responses of one extract."""

    @abstractmethod
    def responses(self) -> DataFrame:
        """Return one row per response with ``RESPONSE_COLUMNS``. Later actions do not refetch."""


class StoredPages(PageSource):
    """Responses that have already landed as a Parquet table."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def responses(self) -> DataFrame:
        return lower_case_columns(self._spark.read.parquet(self._path))


@dataclass(frozen=True)
class HttpFetcher:
    """Fetches one page, retrying network errors, HTTP 429 and 5xx with exponential backoff.

    ``url`` may use ``{endpoint}``, ``{store_id}``, ``{skip}`` and ``{limit}`` placeholders.
    """

    url: str
    timeout_seconds: float = 30
    retries: int = 3
    backoff_seconds: float = 1

    def __call__(self, endpoint: str, store_id: int, skip: int) -> PageResponse:
        url = self.url.format(
            endpoint=endpoint, store_id=store_id, skip=skip, limit=PAGE_SIZE
        )
        status, body = self._get(url)
        for attempt in range(self.retries):
            if status is not None and status != 429 and status < 500:
                break
            time.sleep(self.backoff_seconds * 2**attempt)
            status, body = self._get(url)
        return status, body

    def _get(self, url: str) -> PageResponse:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_seconds) as response:
                return response.status or HTTP_OK, response.read().decode(
                    errors="replace"
                )
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None


class LivePages(PageSource):
    """Fetches listings on the executors, with at most ``connections`` concurrent connections.

    The first page of each listing reports its total, and the remaining pages are then fetched in
    parallel. If those report a larger total, the new pages are fetched in another round. Each round
    is materialized, so downstream actions never repeat a completed request.

    A request without a usable response raises an error, so an outage cannot cause a silent partial
    load. With ``allow_gaps``, the failed response is included in the output instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        fetch: PageFetcher,
        store_ids: Sequence[int] = (1,),
        endpoints: Sequence[str] = tuple(RECORD_TYPES),
        connections: int = 32,
        allow_gaps: bool = False,
    ):
        self._spark = spark
        self._fetch = fetch
        self._first_pages = list(product(endpoints, store_ids, [0]))
        self._connections = connections
        self._allow_gaps = allow_gaps

    def responses(self) -> DataFrame:
        schema = "endpoint string, store_id bigint, page_skip bigint"
        requests_df = create_literal_df(self._spark, self._first_pages, schema)
        response_dfs = []
        while not requests_df.isEmpty():
            response_dfs.append(self._answer(requests_df, len(response_dfs)))
            totals_df = materialize(
                outline_pages(response_dfs[-1]).select(*PAGE_KEY, "total")
            )
            if not self._allow_gaps and (
                gap := totals_df.where(F.isnull("total")).first()
            ):
                raise MissingDataError(
                    f"{gap.endpoint} of store {gap.store_id} has no page at offset {gap.page_skip}"
                )
            requests_df = _next_page_requests(totals_df)
        return union_all(response_dfs)

    def _answer(self, requests_df: DataFrame, round_id: int) -> DataFrame:
        schema = StructType.fromDDL(RESPONSE_COLUMNS)
        partitioned_df = requests_df.repartition(
            self._connections, *requests_df.columns
        )
        # Row ids stay below 2**53, which leaves the high bits for the round id.
        with_ids_df = partitioned_df.withColumn(
            "page_id", F.monotonically_increasing_id() + (round_id << 53)
        )
        fetch_all = partial(_fetch_all, self._fetch, to_arrow_schema(schema))
        return materialize(with_ids_df.mapInArrow(fetch_all, schema))


def _fetch_all(
    fetch: PageFetcher, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for request in batch.to_pylist():
            status, body = fetch(
                request["endpoint"], request["store_id"], request["page_skip"]
            )
            now = datetime.now(UTC).replace(tzinfo=None)
            response = {
                **request,
                "fetched_at": now,
                "http_status": status,
                "body": body,
            }
            yield pa.RecordBatch.from_pylist([response], schema)


def _next_page_requests(totals_df: DataFrame) -> DataFrame:
    """Build requests for the pages after the last requested offset, up to the reported total."""
    progress = totals_df.groupBy(*LISTING_KEY)
    progress = progress.agg(
        F.max("page_skip").alias("asked"), F.max("total").alias("total")
    )
    num_pages = F.ceil((F.col("total") - F.col("asked")) / PAGE_SIZE) - 1
    offset = F.col("asked") + (F.col("page") + 1) * PAGE_SIZE
    return repeat_rows(progress, num_pages, "page").select(
        *LISTING_KEY, offset.alias("page_skip")
    )
