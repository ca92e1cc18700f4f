"""URL allowlists and blocklists of any size, applied with sort-merge range joins.

Reversing a host's labels turns domain matching into prefix matching: ``org.example.www.`` starts with
``org.example.`` and ``org.``. The first join finds all rule hosts that match each address. The second, keyed on
each of these hosts plus the path, finds the matching rule paths. Addresses are deduplicated first, and a host
can span several range partitions, so neither a hot host nor a heavily duplicated URL causes task skew.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tallyhouse.functions.expressions import (
    alias_expressions,
    identifier,
    literal,
    named,
    unique_column_name,
)
from tallyhouse.llm.columns import with_struct_fields
from tallyhouse.llm.range_join import SEPARATOR, join_matching_prefixes
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.folders import materialise, scratch_folder

_HOST_AND_PATH = literal(r"://([^/?#]*)([^?#]*)")
_HOST_STRIP_PATTERN = literal(r"(?s)\A.*@|\.?(?::[0-9]*)?\z")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    bare_hosts: bool = False,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the best matching ``rule`` and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; ``bare_hosts``
    also strips the user info, port and trailing dot. The path follows, up to ``?`` or ``#``. Both are empty if
    the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest ``rule`` (host plus path) takes precedence;
    ties go to the longer host, then to ``block``. If no rule matches, ``rule`` is null and the verdict is
    ``default``. A rule with a null path matches every path, and one without a host or verdict is ignored.
    Duplicate pages are preserved, and duplicate rules count once.
    """
    host, path = (
        f"coalesce(regexp_extract({identifier(url_column)}, {_HOST_AND_PATH}, {n}), '')"
        for n in (1, 2)
    )
    host = _lowercase_host(
        f"regexp_replace({host}, {_HOST_STRIP_PATTERN}, '')" if bare_hosts else host
    )
    address_col = unique_column_name("address", pages)
    rule_col = unique_column_name("winner", pages)
    pages = pages.selectExpr(
        "*", f"struct({host} AS host, {path} AS path) AS {address_col}"
    )

    with scratch_folder(pages.sparkSession) as folder:
        addresses = materialise(pages.select(f"{address_col}.*").distinct(), folder)
        matches = _find_matching_rules(
            addresses, materialise(_normalise_rules(rules), folder), folder
        )
        best_matches = materialise(
            matches.groupBy("host", "path").agg(*named(rule="max(rule)"))
        )

    best_matches = best_matches.selectExpr(
        *alias_expressions({address_col: "struct(host, path)", rule_col: "rule"})
    )
    joined = skew_aware_join(
        pages, best_matches, [address_col], "left", spread_by=[id_column]
    )
    fields = named(
        host=f"{address_col}.host",
        path=f"{address_col}.path",
        rule=f"{rule_col}.name",
        verdict=f"coalesce({rule_col}.verdict, {literal(default)})",
    )
    return with_struct_fields(joined, struct(*fields)).drop(address_col, rule_col)


def _lowercase_host(host: str) -> str:
    return f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _reverse_host(host: str) -> str:
    return f"concat(array_join(reverse(split({host}, '[.]')), '.'), '.')"


def _build_binary_key(*parts: str) -> str:
    return f"concat({f', {SEPARATOR}, '.join(f'CAST({part} AS BINARY)' for part in parts)})"


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Return one row per host and path, with ``rule`` as a struct that sorts by precedence."""
    valid_rules = rules.filter("host != '' AND verdict IS NOT NULL").select(
        "verdict", *named(host=_lowercase_host("host"), path="coalesce(path, '')")
    )
    length_fields = "length(host || path) AS length, length(host) AS host_length"
    rule = f"struct({length_fields}, host || path AS name, max(verdict) AS verdict)"
    return valid_rules.groupBy("host", "path").agg(
        *named(domain=_reverse_host("host"), rule=rule)
    )


def _find_matching_rules(
    addresses: DataFrame, rules: DataFrame, folder: str
) -> DataFrame:
    """Return the longest matching ``rule`` for each pair of address and matching rule host."""
    domains = rules.select(
        *named(key=_build_binary_key("domain"), value="domain")
    ).distinct()
    by_host = join_matching_prefixes(
        addresses.select(
            "*", *named(key=_build_binary_key(_reverse_host("host"), "path"))
        ),
        domains,
    )
    host_matches = materialise(
        by_host.select("host", "path", *named(domain="explode(stack)")), folder
    )

    paths = rules.select(*named(key=_build_binary_key("domain", "path"), value="rule"))
    by_path = join_matching_prefixes(
        host_matches.select(
            "host", "path", *named(key=_build_binary_key("domain", "path", "host"))
        ),
        paths,
    )
    return by_path.filter("size(stack) > 0").select(
        "host", "path", *named(rule="element_at(stack, -1)")
    )
