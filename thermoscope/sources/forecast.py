"""Fetching point forecasts for the watch points and landing the raw responses.

One request per point, made inside ``mapInPandas`` tasks: the number of partitions
caps how many requests run at once. Responses are landed raw (status and body) and
decoded later from storage, so a retried task only repeats requests, never writes a
half-decoded row. The transport is an argument: any callable taking a request dict
and returning ``(status, body)``.
"""

from __future__ import annotations

import http.client
import json
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.columns import point_name
from thermoscope.sources.tables import FORECAST_PAYLOADS_SCHEMA

# What each request asks for: the global model, four surface measures.
REQUEST_TEMPLATE = {
    "model": "gfs",
    "parameters": ["temp", "wind", "pressure", "rh"],
    "levels": ["surface"],
}

Transport = Callable[[dict], tuple[int, str | None]]


def http_transport(url: str, api_key: str, timeout: float = 10.0) -> Transport:
    """A transport posting the request as JSON to ``url``; failures become a status code."""

    def send(request: dict) -> tuple[int, str | None]:
        payload = json.dumps({**request, "key": api_key}).encode()
        req = urllib.request.Request(url, data=payload, headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException):  # refused, dropped or too slow
            return 504, None

    return send


def forecast_requests(points: DataFrame) -> DataFrame:
    """One request per watch point (``name``, ``lat``, ``lon``; repeats kept), each with its ``fetch_id``.

    The ids of a run are drawn and stored before anything is asked. So a task that is tried again, or
    whose result was lost, asks under the same ids.
    """
    run = F.lit(uuid.uuid4().hex)
    return points.select(F.xxhash64(run, F.monotonically_increasing_id()).alias("fetch_id"),
                         point_name("name", "lat", "lon").alias("location_name"),
                         F.col("lat").alias("latitude"), F.col("lon").alias("longitude")).checkpoint()


def ask_with(transport: Transport, partitions: int = 8) -> Callable[[DataFrame], DataFrame]:
    """A service that answers each request by a call of ``transport``, in as many tasks at once as ``partitions``."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for fetch_id, name, lat, lon in batch[["fetch_id", "location_name", "latitude", "longitude"]].itertuples(index=False):
                status, body = transport({**REQUEST_TEMPLATE, "lat": float(lat), "lon": float(lon)})
                rows.append((fetch_id, name, lat, lon, pd.Timestamp.now(tz="UTC"), int(status), body))
            yield pd.DataFrame(rows, columns=FORECAST_PAYLOADS_SCHEMA.names)

    return lambda requests: requests.repartition(partitions).mapInPandas(fetch, FORECAST_PAYLOADS_SCHEMA)


def fetch_forecasts(points: DataFrame, service: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Raw responses for every watch point, one fetch each; ``service`` turns requests into landed responses.

    A failed request is landed with its status and no body.
    """
    return service(forecast_requests(points)).select(*FORECAST_PAYLOADS_SCHEMA.names)


def land_forecasts(responses: DataFrame, path: str) -> None:
    """Append fetched responses to the landing folder read by the decoders; a task's output lands once."""
    responses.write.mode("append").parquet(path)
