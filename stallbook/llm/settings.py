"""Production settings shared by the predefined queries and the corpus pipeline."""

from stallbook.llm.url_rules import ALLOW, BLOCK, UrlRule

MIN_LANGUAGE_SCORE = 0.5
NEAR_DEDUP_OPTIONS = {"shingle_words": 3, "max_distance": 2}
MIN_REPEAT_BYTES = 200
SOURCE_WEIGHTS = (5, 2, 1)
MIX_OPTIONS = {"volume": 1.5, "max_copies": 2}
NUM_SHARDS = 64
SEARCH_TOP_K = 10
SPELLING_OPTIONS = {"min_length": 7, "min_count": 2, "dominance": 10}
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
