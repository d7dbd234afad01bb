"""API keys that are added to a request only as it is sent, and are never saved."""

import json
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any
from urllib.parse import quote, quote_plus, urlencode

from gleanery.operators.calls import Caller, Client, format_error

REDACTED = "***"
KEYWORD_PLACEHOLDER = "{keyword}"


@dataclass(frozen=True)
class ApiKeyService:
    """A service that wants its key as the parameter `key_parameter`. This never holds the key.

    The key is the entry `key_name` of the JSON file `key_file`, or without a file the environment
    variable of that name. Both are read where the job starts. `params` are those of a search, in
    order, with `{keyword}` for the words to search for.
    """

    endpoint: str
    key_parameter: str
    key_name: str
    key_file: str | None = None
    params: Mapping[str, str] = field(default_factory=dict)

    def key(self) -> str:
        """The key. A missing or empty one is an error."""
        known = (
            json.loads(Path(self.key_file).read_bytes())
            if self.key_file
            else os.environ
        )
        if not known.get(self.key_name):
            raise LookupError(
                f"{self.key_file or 'the environment'} has no key {self.key_name}"
            )
        return str(known[self.key_name])


Services = Mapping[str, ApiKeyService]


def with_api_keys(caller: Caller, services: Services) -> Caller:
    """A caller that sends each service's key, and hides all keys in whatever gets stored.

    A key is the first parameter of the `url` of a request with both its `service` and `endpoint`.
    The keys are read now, so a missing one fails before any call. They travel inside the tasks'
    code, which keeps them out of query plans, settings and tables.
    """
    keys = {name: service.key() for name, service in services.items()}
    signatures = {
        (name, service.endpoint): urlencode({service.key_parameter: keys[name]})
        for name, service in services.items()
    }
    spellings = sorted(
        {s for key in keys.values() for s in _key_encodings(key)}, key=len, reverse=True
    )
    secret = re.compile("|".join(map(re.escape, spellings)))

    def connect() -> Client:
        client = caller.connect()

        def call(request: Mapping[str, Any]) -> dict:
            signature = signatures.get((request["service"], request["endpoint"]))
            try:
                answer = client(
                    {**request, "url": _add_key_param(request["url"], signature)}
                )
            except Exception as error:
                answer = {"error": format_error(error)}
            return _redact({**request, **answer}, secret)

        return call

    return replace(caller, connect=connect) if services else caller


def _add_key_param(url: str, signature: str | None) -> str:
    if signature is None:
        return url
    address, _, query = url.partition("?")
    return f"{address}?{signature}&{query}" if query else f"{address}?{signature}"


def _key_encodings(key: str) -> set[str]:
    """How a key looks as it is, inside a URL, and inside JSON."""
    in_json = json.dumps(key)[1:-1]
    in_urls = {quote(key), quote(key, safe=""), quote_plus(key)}
    return {key, *in_urls, in_json, in_json.replace("/", r"\/")}


def _redact(value: Any, secret: re.Pattern) -> Any:
    if isinstance(value, dict):
        return {name: _redact(inner, secret) for name, inner in value.items()}
    if isinstance(value, list):
        return [_redact(inner, secret) for inner in value]
    return secret.sub(REDACTED, value) if isinstance(value, str) else value
