"""The client of the sales API, with the HTTP library replaced: no request leaves the test."""

import datetime as dt
import sys
import types

import pytest

from saleslake.sources.api import http_fetcher


@pytest.fixture()
def sent(monkeypatch):
    calls = []

    class RequestException(Exception):
        pass

    def get(url, params, headers, timeout):
        calls.append((url, params, headers, timeout))
        if params["page"] == 3:
            raise RequestException("no route")
        return types.SimpleNamespace(status_code=200 if params["page"] == 1 else 503, text="[]" if params["page"] == 1 else "busy")

    monkeypatch.setitem(sys.modules, "requests", types.SimpleNamespace(get=get, RequestException=RequestException))
    return calls


def test_answers_errors_and_lost_connections(sent):
    fetch = http_fetcher("https://api.invalid/sales", "made-up token", timeout=5)
    day = dt.date(2023, 11, 24)
    assert [fetch(day, page) for page in (1, 2, 3)] == [(200, "[]"), (503, "busy"), (None, None)]
    assert sent[0] == ("https://api.invalid/sales", {"date": "2023-11-24", "page": 1}, {"Authorization": "made-up token"}, 5)


def test_no_request_without_a_token(sent):
    with pytest.raises(ValueError, match="token"):
        http_fetcher("https://api.invalid/sales", "")
    assert not sent
