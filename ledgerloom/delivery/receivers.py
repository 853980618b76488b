"""Destinations for event delivery.

A receiver is any picklable callable that takes a `Request` and returns a `Response`. It runs on the executors
with at-least-once semantics: events can be resent if a task is retried or a job stops before logging them.
The service is expected to deduplicate by insert ID. Any exception raised by a receiver is logged as a
request with no response, and the remaining requests continue.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyarrow.fs import FileSystem

ACCEPTED = 200


class Request(list[str]):
    """The JSON payloads of one request, oldest first. `number` is its 1-based sequence number within the run."""

    def __init__(self, payloads: list[str], number: int):
        super().__init__(payloads)
        self.number = number


class Response(NamedTuple):
    code: int | None
    body: str


Receiver = Callable[[Request], Response]


@dataclass(frozen=True)
class StubReceiver:
    """Simulates delivery by returning a fixed response without sending anything."""

    code: int | None = ACCEPTED
    body: str = "ok"

    def __call__(self, payloads: list[str]) -> Response:
        return Response(self.code, self.body)


@dataclass(frozen=True)
class FolderReceiver:
    """Writes each request to a JSON Lines file, for services that import from a bucket. A retry overwrites the file."""

    uri: str

    def __call__(self, payloads: list[str]) -> Response:
        content = "".join(f"{payload}\n" for payload in payloads).encode()
        filename = f"{hashlib.sha256(content).hexdigest()}.jsonl"
        fs, folder = FileSystem.from_uri(self.uri)
        fs.create_dir(folder)
        with fs.open_output_stream(f"{folder}/{filename}") as file:
            file.write(content)
        return Response(ACCEPTED, filename)
