"""Client for sending bulk requests to a search cluster from Spark tasks."""

import base64
import http.client
import json
import re
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import batched
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs

# At most 100 documents per request; failed requests are retried up to 5 times with a 1 second initial backoff.
MAX_ACTIONS = 100
MAX_RETRIES = 5
FIRST_PAUSE_SECONDS = 1.0
REQUESTS_IN_FLIGHT = 4
REPORT_SCHEMA = pa.schema(
    {
        "request_id": pa.string(),
        "n_documents": pa.int64(),
        "n_attempts": pa.int64(),
        "refused": pa.list_(pa.struct({"action": pa.string(), "error": pa.string()})),
    }
)

_TIMEOUT_SECONDS = 60

# Takes a URL, headers and a body, and returns the response status and body.
PostFunction = Callable[[str, Mapping[str, str], bytes], tuple[int, bytes]]


class DeliveryError(RuntimeError):
    """Raised when a bulk request fails with a non-retryable error or exhausts its retries."""


class BulkReport(NamedTuple):
    """The result of a bulk request. ``refused`` holds the action and error for each rejected document."""

    request_id: str
    n_documents: int
    n_attempts: int
    refused: list[tuple[str, str]]


def parse_hosts(hosts: str) -> list[str]:
    """The URLs of comma-separated ``scheme:host:port`` addresses."""
    urls = []
    for address in (hosts or "").split(","):
        match = re.fullmatch(r"(https?):([\w.-]+):(\d{1,5})", address, re.ASCII)
        if not match or not 0 < int(match[3]) < 65536:
            raise ValueError(
                f"a search host is written scheme:host:port, not {address!r}"
            )
        urls.append(f"{match[1]}://{match[2]}:{match[3]}")
    return urls


class HttpPost:
    """Sends HTTP POST requests over pooled keep-alive connections."""

    def __init__(self) -> None:
        self._idle: dict[str, list[http.client.HTTPConnection]] = {}

    def __call__(
        self, url: str, headers: Mapping[str, str], body: bytes
    ) -> tuple[int, bytes]:
        url_parts = urlsplit(url)
        idle_connections = self._idle.setdefault(url, [])
        try:
            connection = idle_connections.pop()
        except IndexError:
            connection_cls = (
                http.client.HTTPSConnection
                if url_parts.scheme == "https"
                else http.client.HTTPConnection
            )
            connection = connection_cls(url_parts.netloc, timeout=_TIMEOUT_SECONDS)
        try:
            connection.request("POST", url_parts.path, body, dict(headers))
            response = connection.getresponse()
            result = response.status, response.read()
        except (OSError, http.client.HTTPException) as error:
            connection.close()
            raise ConnectionError(error) from error
        idle_connections.append(connection)
        return result


@dataclass(frozen=True)
class BulkClient:
    """Sends bulk requests with exponential backoff, failing over to the next host on each retry."""

    urls: Sequence[str]
    user: str
    password: str = field(repr=False)
    post: PostFunction = field(default_factory=HttpPost)
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if not (self.urls and self.user and self.password):
            raise ValueError("a search cluster needs hosts, a user and a password")

    def send(self, actions: Sequence[str]) -> BulkReport:
        """Send one bulk request, retrying only the documents that failed with a transient error.

        Documents rejected as invalid, e.g. on a mapping conflict, are reported without failing the
        request. Documents have explicit IDs, so retrying after a lost response is idempotent.
        """
        request_id = uuid.uuid4()
        credentials = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
        headers = {
            "Authorization": f"Basic {credentials}",
            "Content-Type": "application/x-ndjson",
            "X-Opaque-Id": request_id.hex,
        }
        pending, rejected = list(actions), []
        for attempt in range(MAX_RETRIES + 1):
            if attempt:
                self.sleep(FIRST_PAUSE_SECONDS * 2 ** (attempt - 1))
            url = self.urls[(request_id.int + attempt) % len(self.urls)]
            try:
                status, response_body = self.post(
                    f"{url}/_bulk", headers, "".join(pending).encode()
                )
            except OSError as error:
                last_error = f"{url} is unreachable: {error}"
                continue
            statuses = {status}
            if status < 300:
                failed = _parse_failed_items(pending, response_body)
                rejected += [
                    (action, json.dumps(item.get("error")))
                    for action, item in failed
                    if item["status"] == 400
                ]
                pending = [action for action, item in failed if item["status"] != 400]
                statuses = {item["status"] for _, item in failed} - {400}
            if not statuses:
                return BulkReport(request_id.hex, len(actions), attempt + 1, rejected)
            last_error = f"{url} answered with status {sorted(statuses)}"
            if not all(code == 429 or code >= 500 for code in statuses):
                raise DeliveryError(last_error)
        raise DeliveryError(f"gave up after {MAX_RETRIES} retries: {last_error}")

    def send_all(
        self, batches: Iterator[pa.RecordBatch], max_actions: int
    ) -> Iterator[pa.RecordBatch]:
        """Send a task's actions as concurrent bulk requests, producing one report row per request."""
        with ThreadPoolExecutor(REQUESTS_IN_FLIGHT) as pool:
            for batch in batches:
                reports = pool.map(
                    self.send, batched(batch.column(0).to_pylist(), max_actions)
                )
                yield pa.RecordBatch.from_pylist(
                    [report._asdict() for report in reports], REPORT_SCHEMA
                )


@dataclass(frozen=True)
class FolderCluster:
    """A fake ``HttpPost`` for test runs that writes each request to a file in a shared directory."""

    folder: str

    def __post_init__(self) -> None:
        if not urlsplit(self.folder).scheme:
            raise ValueError(
                "without a scheme, each task would take the folder for one on its own disk"
            )

    def __call__(
        self, url: str, headers: Mapping[str, str], body: bytes
    ) -> tuple[int, bytes]:
        fs, output_dir = pyarrow.fs.FileSystem.from_uri(self.folder)
        file_name = uuid.uuid4().hex
        lines = body.decode().split("\n")
        hits = (
            json.loads(action)["index"]
            | {"_source": document, "request_id": headers["X-Opaque-Id"]}
            for action, document in zip(lines[::2], lines[1::2])
        )
        with fs.open_output_stream(f"{output_dir}/.{file_name}") as file:
            file.write("".join(f"{json.dumps(hit)}\n" for hit in hits).encode())
        fs.move(f"{output_dir}/.{file_name}", f"{output_dir}/{file_name}.json")
        return 200, b'{"errors": false}'


def _parse_failed_items(actions: list[str], body: bytes) -> list[tuple[str, dict]]:
    """Return each failed action paired with its item from the bulk response."""
    response = json.loads(body)
    results = (
        zip(actions, response["items"], strict=True) if response.get("errors") else ()
    )
    return [
        (action, item["index"])
        for action, item in results
        if item["index"]["status"] >= 300
    ]
