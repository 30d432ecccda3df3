"""HTTP clients for the live recommender and webhook, called from the executors."""

import hashlib
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from urllib.error import HTTPError
from urllib.parse import urljoin, urlsplit

from canvass.functions.statuses import MAX_REDIRECTS, REDIRECT_STATUS_CODES
from canvass.operators.calls import ServiceResponse
from canvass.operators.delivery import Notification, Webhook, deliver
from canvass.operators.pacing import RateLimiter
from canvass.operators.recommender import Recommender, ask_each


@dataclass(frozen=True)
class Endpoint:
    """An HTTP endpoint that accepts JSON POSTs. The URL and headers may contain credentials."""

    url: str = field(repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60

    def post(
        self, body: str, headers: Mapping[str, str] | None = None
    ) -> ServiceResponse:
        """POST `body`, following redirects, and return the final response whatever its status.

        Raises if no final response is received. The endpoint's own headers are dropped on
        cross-origin redirects.
        """
        url, endpoint_headers = self.url, self.headers
        for _ in range(MAX_REDIRECTS + 1):
            request_headers = {
                "Content-Type": "application/json",
                **endpoint_headers,
                **(headers or {}),
            }
            request = urllib.request.Request(
                url, body.encode(), request_headers, method="POST"
            )
            try:
                response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
            except HTTPError as http_error:
                response = http_error
            with response:
                redirect_url = (
                    response.status in REDIRECT_STATUS_CODES
                    and response.headers.get("Location")
                )
                if not redirect_url:
                    return ServiceResponse(
                        response.status,
                        response.read().decode("utf-8-sig", errors="replace"),
                    )
            url = urljoin(url, redirect_url)
            if urlsplit(url).scheme not in ("http", "https"):
                raise ConnectionError(
                    "redirected to something other than a web address"
                )
            if urlsplit(url)[:2] != urlsplit(self.url)[:2]:
                endpoint_headers = {}
        raise ConnectionError(f"redirected more than {MAX_REDIRECTS} times")

    def notify(self, notification: Notification) -> ServiceResponse:
        """POST a notification with an idempotency key so the receiver can deduplicate retries."""
        idempotency_key = hashlib.sha256(notification.key.encode()).hexdigest()
        return self.post(notification.body, {"Idempotency-Key": idempotency_key})


def live_recommender(endpoint: Endpoint, callers: int = 4) -> Recommender:
    """Return a recommender that calls `endpoint` with at most `callers` concurrent requests."""
    return partial(ask_each, client=endpoint.post, callers=callers)


def live_webhook(
    endpoint: Endpoint,
    pace: RateLimiter = RateLimiter(),
    lanes: int = 1,
    journal: str | None = None,
) -> Webhook:
    """Return a webhook that posts to `endpoint`, rate limited by `pace` across all lanes.

    Multiple lanes only help if the response latency exceeds the interval between requests.
    See `deliver`.
    """
    return partial(
        deliver, sender=endpoint.notify, lanes=lanes, pace=pace, journal=journal
    )
