"""Tests for the search client, using a fake URL and credentials and no network requests."""

import io
import json
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from jobtide.plans.extract import SearchFailedError, fetch_all
from jobtide.sources import search_service
from jobtide.sources.search_service import SearchService, http_get
from tests.builders import DE, GB_SEGMENT, at, day, make_df, make_segments, values

URL = "https://search.invalid/jobs"


@pytest.fixture
def listed(spark):
    return make_df(spark, "search_segments", make_segments(DE, GB_SEGMENT))


def test_every_page_of_every_segment_is_requested_once(listed, tmp_path):
    call_log = tmp_path / "calls"

    def echo_transport(url, timeout):
        with call_log.open("a") as log:
            log.write(".")
        return 200, json.dumps({"url": url, "timeout": timeout})

    pages_df = fetch_all(
        SearchService(URL, "id", "k&y", transport=echo_transport), listed, 3, at(5)
    )
    assert values(pages_df, "search_country", "page", "extract_date") == [
        (country, page, day(5)) for country in ("de", "gb") for page in (1, 2, 3)
    ]
    request = json.loads(
        pages_df.filter("search_country = 'gb' and page = 2").first().body
    )
    parsed_url = urlsplit(request["url"])
    assert (parsed_url.path, request["timeout"]) == ("/jobs/gb/search/2", 20)
    assert dict(parse_qsl(parsed_url.query)) == {
        "app_id": "id",
        "app_key": "k&y",
        "what": "ai engineer",
        "results_per_page": "50",
        "content-type": "application/json",
    }
    assert call_log.read_text() == "." * 6


@pytest.mark.parametrize("answer", [(503, None), (None, None), (200, "<html>")])
def test_fetch_fails_if_any_page_fails(listed, answer):
    def failing_transport(url, _timeout):
        return answer if "/gb/search/2" in url else (200, "{}")

    with pytest.raises(SearchFailedError, match="page 2 for gb/ai_engineer"):
        fetch_all(
            SearchService(URL, "id", "key", transport=failing_transport),
            listed,
            2,
            at(5),
        )


def test_credentials_are_required_and_omitted_from_repr(monkeypatch):
    monkeypatch.setenv("JOBTIDE_APP_ID", "id")
    monkeypatch.delenv("JOBTIDE_APP_KEY", raising=False)
    with pytest.raises(ValueError, match="JOBTIDE_APP_KEY"):
        SearchService.from_environment(URL)
    monkeypatch.setenv("JOBTIDE_APP_KEY", "made-up-key")
    assert "made-up-key" not in repr(SearchService.from_environment(URL))


def test_url_without_scheme_is_rejected_on_init():
    with pytest.raises(ValueError, match="not an http"):
        SearchService("search.invalid", "id", "key")


class FakeResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (FakeResponse('{"a": "ö"}'.encode()), (200, '{"a": "ö"}')),
        (HTTPError(URL, 429, "slow down", None, None), (429, None)),
        (TimeoutError(), (None, None)),
        (ValueError(f"cannot read {URL}?app_key=made-up-key"), (None, None)),
    ],
)
def test_http_get_maps_responses_and_errors_to_status_and_body(
    monkeypatch, outcome, expected
):
    def fake_urlopen(_url, timeout):
        assert timeout == 20
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(search_service, "urlopen", fake_urlopen)
    assert http_get(URL, 20) == expected
