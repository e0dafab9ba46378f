"""Fetch pages over HTTP, reusing a host's connection and cookies across requests."""

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from http import client
from http.cookiejar import Cookie, CookieJar
from typing import NamedTuple

from rookmill.functions.charsets import decode_body


class HttpResponse(NamedTuple):
    """``http_status`` is None if no response was received. ``final_url`` is set only on redirect."""

    http_status: int | None = None
    html: str | None = None
    final_url: str | None = None


# Called with (url, user_agent, timeout).
PageFetcher = Callable[[str, str, float], HttpResponse]


def http_get(
    url: str, user_agent: str, timeout: float, open_url: Callable | None = None
) -> HttpResponse:
    """Fetch one page. A body still downloading after ``timeout`` is treated as no response."""
    deadline = time.monotonic() + timeout
    try:
        parts = urllib.parse.urlsplit(url)
        if parts.scheme not in ("http", "https"):
            return HttpResponse()
        idna_parts = parts._replace(netloc=parts.netloc.encode("idna").decode())
        encoded_url = urllib.parse.quote(
            idna_parts.geturl(), safe="%/:?#[]@!$&'()*+,;="
        )
        request = urllib.request.Request(
            encoded_url, headers={"User-Agent": user_agent}
        )
        with (open_url or urllib.request.urlopen)(request, timeout=timeout) as response:
            body = bytearray()
            while chunk := response.read1():
                if time.monotonic() > deadline:
                    return HttpResponse()
                body += chunk
            _, html = decode_body(bytes(body), response.headers.get_content_charset())
            return HttpResponse(
                response.status,
                html,
                None if response.url == encoded_url else response.url,
            )
    except urllib.error.HTTPError as error:
        return HttpResponse(error.code)
    except (OSError, ValueError, client.HTTPException):
        return HttpResponse()


@contextmanager
def http_session(cookies: CookieJar | None = None) -> Iterator[PageFetcher]:
    """Yield an ``http_get`` wrapper that reuses ``cookies`` and its connection. Not thread-safe."""
    with closing(_KeepAliveHandler()) as connection:
        cookie_processor = urllib.request.HTTPCookieProcessor(cookies)
        opener = urllib.request.build_opener(connection, cookie_processor)

        def get(url: str, user_agent: str, timeout: float) -> HttpResponse:
            response = http_get(url, user_agent, timeout, opener.open)
            if response.html is None:
                # Unread body bytes would otherwise be parsed as the next response.
                connection.close()
            return response

        yield get


def cookies_to_json(cookies: CookieJar) -> str:
    """Serialize a session's cookies so that another task can restore them."""
    cookie_dicts = [
        {k: v for k, v in vars(cookie).items() if k != "_rest"} for cookie in cookies
    ]
    return json.dumps(cookie_dicts)


def cookies_from_json(cookies_json: str) -> CookieJar:
    cookies = CookieJar()
    for attributes in json.loads(cookies_json):
        cookies.set_cookie(Cookie(**attributes, rest={}))
    return cookies


class _KeepAliveHandler(urllib.request.BaseHandler):
    """Keeps one connection open to the most recent host. Proxied requests fall back to urllib."""

    handler_order = urllib.request.HTTPHandler.handler_order - 1

    def __init__(self):
        self._origin = self._connection = None

    def http_open(self, request: urllib.request.Request) -> client.HTTPResponse | None:
        if request.host != urllib.parse.urlsplit(request.full_url).netloc:
            return None
        if self._origin == (request.type, request.host):
            try:
                return self._ask(request)
            except TimeoutError:
                raise
            except (OSError, client.HTTPException):
                # A host may drop an idle connection at any time, so reconnect and retry.
                pass
        self.close()
        connection_cls = (
            client.HTTPSConnection if request.type == "https" else client.HTTPConnection
        )
        self._connection = connection_cls(request.host, timeout=request.timeout)
        self._origin = request.type, request.host
        return self._ask(request)

    https_open = http_open

    def close(self) -> None:
        if self._connection:
            self._connection.close()
        self._origin = self._connection = None

    def _ask(self, request: urllib.request.Request) -> client.HTTPResponse:
        self._connection.request(
            "GET", request.selector, headers=dict(request.header_items())
        )
        response = self._connection.getresponse()
        response.url, response.msg = request.full_url, response.reason
        return response
