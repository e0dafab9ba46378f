"""HTTP session tests using synthetic hosts, cookies and responses; no socket is opened."""

import io
import socket
from unittest.mock import Mock

import pytest

from rookmill.sources.http import cookies_to_json, cookies_from_json, http_session


def make_http_response(status: int, body: str = "", *headers: str) -> bytes:
    lines = [f"HTTP/1.1 {status} X", f"Content-Length: {len(body)}", *headers, "", body]
    return "\r\n".join(lines).encode()


@pytest.fixture
def converse(monkeypatch):
    """Provide a helper that fetches URLs in one session over mocked sockets.

    The helper returns the responses and a (host, requests) pair for each connection.
    """
    monkeypatch.setenv("no_proxy", "*")

    def run_session(
        urls: list[str], raw_responses: list[bytes], cookies=None
    ) -> tuple[list, list]:
        pending, connections = iter(raw_responses), []

        def fake_connect(address, *_):
            connections.append((address[0], requests := []))
            return Mock(
                sendall=requests.append, makefile=lambda _: io.BytesIO(next(pending))
            )

        monkeypatch.setattr(socket, "create_connection", fake_connect)
        with http_session(cookies) as get:
            return [get(f"http://{url}", "bot", 2) for url in urls], connections

    return run_session


def test_session_reuses_connection_and_cookies_for_same_host(converse):
    raw_responses = [
        make_http_response(200, "one", "Set-Cookie: visit=1"),
        make_http_response(302, "moved", "Location: /c"),
        make_http_response(200, "two"),
    ]
    responses, [(_, requests)] = converse(["e.test/a", "e.test/b"], raw_responses)
    assert responses == [(200, "one", None), (200, "two", "http://e.test/c")]
    assert [b"Cookie: visit=1" in request for request in requests] == [
        False,
        True,
        True,
    ]
    assert all(b"user-agent: bot" in request.lower() for request in requests)


def test_serialized_cookies_are_restored_in_new_session(converse):
    cookies = cookies_from_json("[]")
    converse(
        ["e.test/a/b"],
        [make_http_response(200, "one", "Set-Cookie: visit=1; Path=/a; HttpOnly")],
        cookies,
    )
    restored = cookies_from_json(cookies_to_json(cookies))
    _, [(_, requests)] = converse(
        ["e.test/a/c", "e.test/d"], [make_http_response(200, "two")] * 2, restored
    )
    assert [b"Cookie: visit=1" in request for request in requests] == [True, False]


def test_cookies_are_not_sent_on_cross_host_redirect(converse):
    raw_responses = [
        make_http_response(
            302, "", "Set-Cookie: visit=1", "Location: http://other.test/"
        ),
        make_http_response(200),
    ]
    responses, [_, (host, [request])] = converse(["e.test/a"], raw_responses)
    assert responses == [(200, "", "http://other.test/")]
    assert host == "other.test" and b"Cookie" not in request


def test_session_reconnects_after_dropped_connection_or_partial_read(converse):
    raw_responses = [
        make_http_response(200, "one"),
        b"",
        make_http_response(404, "unread"),
        make_http_response(200, "three"),
        b"",
        b"",
    ]
    responses, connections = converse([f"e.test/{n}" for n in range(4)], raw_responses)
    assert [response.http_status for response in responses] == [200, 404, 200, None]
    assert [len(requests) for _, requests in connections] == [2, 1, 2, 1]
