"""Allow or block pages based on URL rules."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.common.tasks import make_arrow_udf
from sitemerge.llm.urls.automaton import NO_MATCH, GlobAutomaton, escape
from sitemerge.llm.urls.canonical import canonical

ALLOW, BLOCK = "allow", "block"

# Every task holds the automaton in memory: about two bits per pattern character, times the alphabet size.
MAX_PATTERN_CHARACTERS = 1 << 20

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class SiteRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            not self.path.startswith("/")
            or set(self.host) & set("/?#")
            or set(self.path) & set("?#")
        ):
            raise ValueError(f"not a host and a path: {self.host!r}, {self.path!r}")

    def __str__(self) -> str:
        return self.host + self.path

    @property
    def patterns(self) -> tuple[str, str]:
        host_pattern = f"{escape(self.host.encode().lower().decode() + self.path)}**"
        return host_pattern, f"*.{host_pattern}"


@dataclass(frozen=True)
class GlobRule:
    """Matches ``pattern`` against a URL's ``canonical`` form, with or without its query (see ``automaton``)."""

    verdict: str
    pattern: str


def judge_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    glob_rules: Sequence[GlobRule] = (),
    default: str = ALLOW,
) -> DataFrame:
    """Apply the rules to each row's ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path
    runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    The longest matching site rule takes precedence, with ties broken by input order, and is recorded in ``rule``.
    Otherwise the first matching glob rule applies, falling back to ``default``. ``pattern`` is the glob that
    matched, if any. All rows are preserved without a shuffle, and existing columns with these names are
    overwritten. Empty input returns no rows.
    """
    outcomes = [
        {"rule": str(rule), "verdict": rule.verdict, "pattern": pattern}
        for rule in sorted(site_rules, key=lambda rule: -len(str(rule)))
        for pattern in rule.patterns
    ]
    glob_offset = len(outcomes)
    outcomes += [
        {"verdict": rule.verdict, "pattern": rule.pattern} for rule in glob_rules
    ]
    patterns = [outcome["pattern"] for outcome in outcomes]
    if sum(map(len, patterns)) > MAX_PATTERN_CHARACTERS:
        raise ValueError(
            f"the rules may have {MAX_PATTERN_CHARACTERS} characters at most; join longer lists of hosts"
        )
    if not {default, *(outcome["verdict"] for outcome in outcomes)} <= {ALLOW, BLOCK}:
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")
    fields = ("rule", "verdict", "pattern")
    sites = GlobAutomaton(patterns[:glob_offset])
    globs = GlobAutomaton(patterns[glob_offset:])
    outcome_lookup = pa.array(
        [*outcomes, {"verdict": default}],
        pa.struct([(name, pa.string()) for name in fields]),
    )

    def match_rules(urls: pa.Array) -> pa.Array:
        raw_urls = urls.to_pylist()
        normalized = list(map(canonical, raw_urls))
        without_query = [url.partition("?")[0] for url in normalized]
        matches = np.array(
            [
                sites.first_match(raw_urls),
                globs.first_match(normalized),
                globs.first_match(without_query),
            ]
        )
        indices = np.where(
            matches == NO_MATCH,
            len(outcome_lookup) - 1,
            matches + [[0], [glob_offset], [glob_offset]],
        )
        return outcome_lookup.take(indices.min(axis=0))

    host, path, query = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATH_QUERY_PATTERN, group)
        for group in (1, 2, 3)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    match_rules_udf = make_arrow_udf(
        pages.sparkSession, match_rules, "rule string, verdict string, pattern string"
    )
    outcome = match_rules_udf(F.concat(host, path, query))
    return pages.withColumns(
        {"host": host, "path": path, **{name: outcome[name] for name in fields}}
    )
