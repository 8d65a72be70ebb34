"""Deduplicate cumulative chat log snapshots and render the remaining conversations as training text.

A service that logs the full history with every request stores many increasingly long snapshots of each
conversation. Rolling hashes of turn prefixes identify the conversations that are a prefix of a longer one.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

- Only the relative order of turn numbers matters. Ties are broken by role and text hash. Turns with a null
  number sort last, ordered by hash.
- Duplicate rows count once. Rows with a null ``conv_id`` are dropped.
- A null role defaults to ``unknown`` and a null text to an empty string. Texts are compared and rendered in full.
- Empty input returns an empty result.

To avoid skew from very long conversations, numbered or not, windows and turn arrays are partitioned into sections
(ranges of turn numbers). Sections oversized by duplicate turn numbers are split further by number, role and text hash.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattloom.functions.sql import literal, window_clause
from wattloom.llm.batches import TEXT
from wattloom.llm.bloom import BloomFilter
from wattloom.llm.tables import MaterializedResult
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns, project
from wattloom.operators.joins import broadcast_or_salted_join

TURNS_PER_SECTION = 1024

_SECTION_KEYS = ["conv_id", "section"]
_TIE_KEYS = ["conv_id", "turn", "role"]
_PART_KEYS = ["conv_id", "part"]
_HASH_COLUMNS = ["high", "low"]
_CONVERSATION_HASH = "xxhash64(conv_id)"

# Turns with a null number are hashed to one of the 2 ** 26 largest bigint values.
_FALLBACK_TURN_NUMBER = f"{2**63 - 1} - shiftrightunsigned(xxhash64(role, text), 38)"


class ChatTemplate(NamedTuple):
    """The delimiters around each turn's role and text, and the role to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def _prepare_turns(conversations: DataFrame, turns_per_section: int) -> DataFrame:
    turns = conversations.where("conv_id IS NOT NULL").selectExpr(
        "conv_id", "turn", "coalesce(role, 'unknown') AS role", f"{TEXT} AS text"
    )
    numbered = with_columns(
        turns, {"turn": f"coalesce(bigint(turn), {_FALLBACK_TURN_NUMBER})"}
    )
    return with_columns(
        numbered,
        {
            "section": f"turn div {turns_per_section:d}",
            "digest": "unhex(sha2(text, 256))",
        },
    )


def _find_skewed_ties(
    distinct_turns: DataFrame, turns_per_section: int
) -> MaterializedResult:
    """Return each (``conv_id``, ``turn``, ``role``) key in an oversized section with its bucket count, ``n_pieces``."""
    section_sizes = aggregate(distinct_turns, _SECTION_KEYS, {"size": "count(*)"})
    oversized = MaterializedResult(
        section_sizes.where(f"size > {turns_per_section:d}"), "overfull-sections"
    )
    skewed_turns = broadcast_or_salted_join(
        distinct_turns,
        oversized.rows,
        _SECTION_KEYS,
        oversized.count,
        "digest",
        "left_semi",
    )
    return MaterializedResult(
        aggregate(
            skewed_turns,
            _TIE_KEYS,
            {"n_pieces": f"ceil(count(*) / {turns_per_section:d})"},
        ),
        "crowded-ties",
    )


def _split_skewed_sections(
    turns: DataFrame, skewed_ties: MaterializedResult
) -> DataFrame:
    """Give each bucket of a skewed key its own section. Buckets are digest ranges, which preserves turn order."""
    bucket_expr = "shiftright(bigint(conv(hex(substring(digest, 1, 4)), 16, 10)) * n_pieces, 32) AS piece"
    joined = broadcast_or_salted_join(
        turns, skewed_ties.rows, _TIE_KEYS, skewed_ties.count, "digest"
    )
    section_expr = f"struct(section, nvl2(n_pieces, struct(turn, role, {bucket_expr}), NULL) AS tie)"
    return with_columns(joined, {"section": section_expr}).drop("n_pieces")


def _with_running_totals(
    turns: DataFrame, agg_func: str, operator: str, exprs: Mapping[str, str]
) -> DataFrame:
    """Add running totals over a conversation's preceding turns, combining cross-section and within-section totals."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    section_window = window_clause(["conv_id"], "section", frame)
    turn_window = (
        f"OVER (PARTITION BY conv_id, section ORDER BY turn, role, digest {frame})"
    )
    section_totals = aggregate(
        turns,
        _SECTION_KEYS,
        {name: f"{agg_func}({expr})" for name, expr in exprs.items()},
    )
    section_offsets = with_columns(
        section_totals,
        {name: f"coalesce({agg_func}({name}) {section_window}, 0)" for name in exprs},
    )
    running_totals = {
        name: f"{name} {operator} coalesce({agg_func}({expr}) {turn_window}, 0)"
        for name, expr in exprs.items()
    }
    return with_columns(turns.join(section_offsets, _SECTION_KEYS), running_totals)


def _hash_turns(
    conversations: DataFrame, turns_per_section: int
) -> tuple[DataFrame, MaterializedResult]:
    """Return the distinct turns, with a 128-bit hash of position and content instead of text, and the skewed ties."""
    distinct_turns = MaterializedResult(
        _prepare_turns(conversations, turns_per_section).drop("text").distinct(),
        "turns",
    ).rows
    skewed_ties = _find_skewed_ties(distinct_turns, turns_per_section)
    numbered = _with_running_totals(
        _split_skewed_sections(distinct_turns, skewed_ties),
        "sum",
        "+",
        {"position": "1"},
    )
    hash_exprs = {
        name: f"xxhash64({literal(name)}, position, role, digest)"
        for name in _HASH_COLUMNS
    }
    return (
        MaterializedResult(with_columns(numbered, hash_exprs), "turn-hashes").rows,
        skewed_ties,
    )


def _filter_maximal(hashed_turns: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop prefixes of longer ones. A prefix's hash is the XOR of its turn hashes."""
    prefixes = _with_running_totals(
        hashed_turns, "bit_xor", "^", {f"prefix_{name}": name for name in _HASH_COLUMNS}
    )
    prefix_hashes = project(
        prefixes.where("position > 0"),
        [],
        {name: f"prefix_{name}" for name in _HASH_COLUMNS},
    ).distinct()
    full_hashes = aggregate(
        hashed_turns,
        ["conv_id"],
        {name: f"bit_xor({name})" for name in _HASH_COLUMNS} | {"n_turns": "count(*)"},
    )
    deduplicated = aggregate(
        full_hashes,
        _HASH_COLUMNS,
        {"conv_id": "max(conv_id)", "n_turns": "max(n_turns)", "n_copies": "count(*)"},
    )
    # Materialize first; otherwise the optimizer would join before deduplicating heavily repeated conversations.
    return (
        MaterializedResult(deduplicated, "conversations")
        .rows.join(prefix_hashes, _HASH_COLUMNS, "left_anti")
        .drop(*_HASH_COLUMNS)
    )


def find_maximal_conversations(
    conversations: DataFrame, turns_per_section: int = TURNS_PER_SECTION
) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for conversations that are not a prefix of a longer one.

    Identical conversations are deduplicated to the largest ``conv_id`` and counted in ``n_copies``.
    """
    return _filter_maximal(_hash_turns(conversations, turns_per_section)[0])


def _assign_overflow_parts(
    hashed_turns: DataFrame, turns_per_section: int
) -> MaterializedResult:
    """Assign sections to parts by starting position. Part 0 is omitted, so only long conversations need a lookup."""
    parts = aggregate(
        hashed_turns,
        _SECTION_KEYS,
        {"part": f"int(min(position) div {turns_per_section:d})"},
    )
    return MaterializedResult(parts.where("part > 0"), "later-parts")


def _render_expressions(template: ChatTemplate) -> dict[str, str]:
    """Build SQL that renders ``turns`` as text and computes the trained role's text spans, including end delimiters."""
    before_role, after_role, after_text, trained_role = map(literal, template)
    header = f"concat({before_role}, t.role, {after_role})"
    body = f"concat(t.text, {after_text})"
    start = f"seen.length + length({header})"
    end = f"{start} + length({body})"
    span = f"named_struct('start', {start}, 'end', {end})"
    spans = f"""aggregate(
        turns,
        named_struct('length', 0, 'spans', CAST(array() AS array<struct<start: int, end: int>>)),
        (seen, t) -> named_struct(
            'length', {end}, 'spans', if(t.role = {trained_role}, array_append(seen.spans, {span}), seen.spans)),
        seen -> seen.spans)"""
    return {
        "text": f"array_join(transform(turns, t -> concat({header}, {body})), '')",
        "trained_spans": spans,
    }


def collapse_snapshots(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_section: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Render the maximal conversations as text. A Bloom filter avoids shuffling the texts of dropped snapshots.

    Returns ``conv_id``, ``part``, ``n_parts``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``. Spans are
    end-exclusive code point offsets into ``text``. A conversation of up to ``turns_per_section`` turns yields one
    row, regardless of turn numbering. A longer one is split into ``n_parts`` rows of about that many turns, with
    ``part`` ascending from 0.
    """
    raw_turns = conversations.select("conv_id", "turn", "role", "text")
    hashed_turns, skewed_ties = _hash_turns(raw_turns, turns_per_section)
    maximal = MaterializedResult(_filter_maximal(hashed_turns), "maximal-conversations")
    _, candidates = BloomFilter.of(
        maximal.rows, _CONVERSATION_HASH, maximal.count
    ).split(raw_turns, _CONVERSATION_HASH)
    overflow = _assign_overflow_parts(hashed_turns, turns_per_section)
    turns = _split_skewed_sections(
        _prepare_turns(candidates, turns_per_section), skewed_ties
    )
    turns = broadcast_or_salted_join(
        turns, overflow.rows, _SECTION_KEYS, overflow.count, "digest"
    ).fillna({"part": 0})
    turns_by_part = aggregate(
        turns,
        _PART_KEYS,
        {"turns": "sort_array(collect_set(struct(turn, role, hex(digest), text)))"},
    )
    part_counts = aggregate(
        overflow.rows, ["conv_id"], {"n_parts": "int(count(DISTINCT part)) + 1"}
    )
    with_counts = broadcast_or_salted_join(
        maximal.rows, part_counts, ["conv_id"], overflow.count, "conv_id"
    ).fillna({"n_parts": 1})
    parts = with_columns(
        with_counts,
        {"part": f"explode(sequence(0, int(n_turns div {turns_per_section:d})))"},
    )
    return project(
        turns_by_part.join(parts, _PART_KEYS),
        [*_PART_KEYS, "n_parts", "n_turns", "n_copies"],
        _render_expressions(template),
    )
