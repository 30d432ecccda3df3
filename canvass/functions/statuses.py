"""SQL predicates that classify a send by its receipt's `http_status`. They never return null."""

HAS_RESPONSE_SQL = "(http_status IS NOT NULL)"
NO_RESPONSE_SQL = "(http_status IS NULL)"
ACCEPTED_SQL = f"({HAS_RESPONSE_SQL} AND http_status BETWEEN 200 AND 299)"
REJECTED_SQL = f"({HAS_RESPONSE_SQL} AND http_status NOT BETWEEN 200 AND 299)"

# Redirects that preserve the POST method and body, and the maximum number to follow.
REDIRECT_STATUS_CODES = (307, 308)
MAX_REDIRECTS = 30
