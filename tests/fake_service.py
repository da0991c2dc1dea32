"""In-process fake of the history and geocoding APIs that needs no network access."""

import json
import uuid
from dataclasses import dataclass
from pathlib import Path

from barolake.functions.times import HOUR
from barolake.sources.http import Connection

# Dummy key for tests only.
API_KEY = "not-a-real-key"


@dataclass(frozen=True)
class FakeService:
    """Fake transport that serves one record per hour and logs each request to the ``log`` directory.

    Requests with ``start`` at or after ``outage_from`` get an error response that echoes the API key.
    """

    log: Path
    page_size: int = 24
    outage_from: int | None = None

    def connection(self) -> Connection:
        self.log.mkdir(exist_ok=True)
        return Connection(API_KEY, transport=self, concurrency=2, backoff_seconds=0)

    def calls(self) -> list[dict]:
        return [json.loads(log_file.read_text()) for log_file in self.log.iterdir()]

    def __call__(self, url: str, params: dict) -> tuple[int, str]:
        (self.log / uuid.uuid4().hex).write_text(json.dumps({"url": url} | params))
        if params["appid"] != API_KEY:
            return 401, "{}"
        if "q" in params:
            is_known = params["q"].startswith("Found")
            return 200, json.dumps(
                [{"name": "Found Town", "lat": 5, "lon": 6.5}] if is_known else []
            )
        if self.outage_from is not None and params["start"] >= self.outage_from:
            return 502, f"no answer for {params}"
        first_hour = -(-params["start"] // HOUR) * HOUR
        timestamps = range(first_hour, params["end"] + 1, HOUR)[: self.page_size]
        readings = {"main": {"temp": 283.15, "aqi": 2}, "rain": {"1h": 0.25}}
        return 200, json.dumps({"list": [{"dt": dt} | readings for dt in timestamps]})
