"""A keep-alive HTTP session that reuses connections to a publisher across requests."""

from collections.abc import Mapping
from http import HTTPStatus
from http.client import HTTPConnection, HTTPException, HTTPResponse, HTTPSConnection
from typing import Any
from urllib.parse import urljoin, urlsplit, urlunsplit

from ratemill.workers import register_pickle_by_value

register_pickle_by_value(__name__)

TIMEOUT_SECONDS = 30

# Other schemes are rejected: a `file:` URL would copy an executor's files to the landing folder.
_SCHEMES = {"http": HTTPConnection, "https": HTTPSConnection}
_HEADERS = {"Accept": "application/json", "User-Agent": "ratemill"}
_MAX_REDIRECTS = 5


class HttpSession:
    """A fetcher for one host's requests, used as a context manager.

    `schemes` maps each allowed URL scheme to its connection class.
    """

    def __init__(self, host: str, schemes: Mapping[str, type] = _SCHEMES):
        self.host = host
        self._schemes = schemes
        self._open: dict[tuple[str, str], HTTPConnection] = {}

    def __enter__(self) -> "HttpSession":
        return self

    def __exit__(self, *exc_info) -> None:
        for connection in self._open.values():
            connection.close()

    def __call__(self, request: Mapping[str, Any]) -> tuple[str | None, str | None]:
        url = request["url"]
        for _ in range(_MAX_REDIRECTS + 1):
            response, content = self._get(url)
            if response.status < HTTPStatus.MULTIPLE_CHOICES:
                return (
                    content.decode(response.headers.get_content_charset("utf-8-sig")),
                    None,
                )
            if (
                response.status >= HTTPStatus.BAD_REQUEST
                or "Location" not in response.headers
            ):
                break
            url = urljoin(url, response.headers["Location"])
        return None, f"HTTP {response.status}"

    def _get(self, url: str) -> tuple[HTTPResponse, bytes]:
        scheme, netloc, path, query, _ = urlsplit(url)
        if scheme not in self._schemes:
            raise ValueError(f"Will not open an address with the scheme '{scheme}'")
        key = scheme, netloc.lower()
        is_reused = key in self._open
        if not is_reused:
            self._open[key] = self._schemes[scheme](netloc, timeout=TIMEOUT_SECONDS)
        try:
            self._open[key].request(
                "GET", urlunsplit(("", "", path, query, "")), headers=_HEADERS
            )
            response = self._open[key].getresponse()
            return response, response.read()
        except (OSError, HTTPException) as error:
            self._open.pop(key).close()
            # The server may have closed the idle connection, so retry on a new one.
            if is_reused and isinstance(error, ConnectionError):
                return self._get(url)
            raise
