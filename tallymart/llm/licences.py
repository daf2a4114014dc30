"""Detect licence text in documents, tolerating substituted, inserted and deleted words.

All templates are indexed in one word-level suffix automaton (Blumer et al., "Complete inverted
files for efficient text retrieval and analysis", 1987). Running a text through it yields the
*matching statistics*: for each word, the longest sequence ending there that occurs in any template.
Long matches that appear in the same order in the text and a template are chained into a span.

The scan is a single pass with no shuffle, and the automaton's size depends only on the templates.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.buffers import (
    find_run_starts,
    sliced_udf,
    split_words,
    to_struct_array,
)
from tallymart.llm.frames import flatten, pair_rows_with_value, sanitised_text
from tallymart.llm.licence_texts import TEMPLATES, LicenceTemplate

_ROOT_STATE = 0


class _MatchSpan(NamedTuple):
    """A span of text matching ``covered`` words of a template. All bounds are inclusive."""

    covered: int
    first_word: int
    last_word: int
    template: int
    template_first: int
    template_last: int


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Match each document against the licence templates and add the results as columns.

    Words are sequences of ASCII letters, digits and non-ASCII characters, indexed from 0, with A-Z
    lowercased. Templates shorter than ``2 * min_match`` words must match exactly. Longer ones must
    reach ``min_coverage`` using matches of at least ``min_match`` words, at most ``max_gap`` words
    apart. When spans overlap, the one covering the most words is kept; ties go to the earlier span.

    Adds ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` (the count,
    first and last start positions, and labels of base phrase matches); ``labels`` for all matches;
    ``score`` (the highest coverage); and ``spans``. Labels are deduplicated, sorted and
    comma-separated.

    Texts with no match, including null and empty ones, get no labels, null positions and a score
    of 0. Texts are never truncated, duplicate rows get identical results, and empty input produces
    empty output.
    """
    scanner = partial(
        _scan, _SuffixAutomaton(templates, min_match), max_gap, min_coverage
    )
    span_type = ", ".join(f"{field}: bigint" for field in _MatchSpan._fields)
    scan_udf = sliced_udf(scanner, f"n_words bigint, spans array<struct<{span_type}>>")
    lengths = np.diff(
        _tokenize_words(pa.array([template.text for template in templates]))[1]
    ).tolist()

    def annotate_span(span: Column) -> Column:
        template_id = span["template"].cast("int")
        return (
            span.withField(
                "label", F.lit([template.label for template in templates])[template_id]
            )
            .withField(
                "base", F.lit([template.base for template in templates])[template_id]
            )
            .withField("coverage", span["covered"] / F.lit(lengths)[template_id])
        )

    def format_labels(spans_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{spans_col}.label")), ",")

    summary = F.struct(
        "value.n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
        "spans",
    )
    return flatten(
        pair_rows_with_value(docs, scan_udf(sanitised_text()))
        .withColumn("spans", F.transform("value.spans", annotate_span))
        .withColumn("base", F.filter("spans", lambda span: span["base"]))
        .select("row", summary.alias("value"))
    )


class _SuffixAutomaton:
    """A word-level suffix automaton over all templates.

    Each state represents the word sequences that share the same end positions in the templates.
    Per state, ``longest`` is the length of the longest sequence, ``link`` is the suffix link,
    ``ends`` lists the end positions in long templates, and ``phrases`` lists the exact-match
    templates that end there.
    """

    def __init__(self, templates: Sequence[LicenceTemplate], min_match: int):
        words, offsets = _tokenize_words(
            pa.array([template.text for template in templates], pa.string())
        )
        self.lengths = np.diff(offsets).tolist()
        if min([*self.lengths, min_match]) < 2 or not templates:
            raise ValueError("need templates and matches of at least two words")
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.min_match = min_match
        sequences = [
            encoded.indices[start:stop].to_pylist() for start, stop in pairwise(offsets)
        ]
        self.neighbours = np.unique(
            [a << 32 | b for ids in sequences for a, b in pairwise(ids)]
        )

        self.moves = [{}]
        self.link = [None]
        self.longest = [0]
        for ids in sequences:
            state = _ROOT_STATE
            for word in ids:
                state = self._extend(state, word)

        self.ends = defaultdict(list)
        self.phrases = defaultdict(list)
        for template_id, ids in enumerate(sequences):
            states = [state for state, _ in self.matching_statistics(ids)]
            if templates[template_id].base or len(ids) < 2 * min_match:
                self.phrases[states[-1]].append(template_id)
                continue
            for pos, state in enumerate(states):
                for suffix in self.long_suffixes(state):
                    self.ends[suffix].append((template_id, pos))
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.phrases[state] += self.phrases[self.link[state]]

    def matching_statistics(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest template match ending at each word."""
        state = length = 0
        for word in words:
            while state != _ROOT_STATE and word not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.moves[state]:
                state = self.moves[state][word]
                length = length + 1
            yield state, length

    def long_suffixes(self, state: int) -> Iterator[int]:
        while self.longest[state] >= self.min_match:
            yield state
            state = self.link[state]

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _extend(self, last_state: int, word: int) -> int:
        if word in self.moves[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add({}, _ROOT_STATE, self.longest[last_state] + 1)
        state = last_state
        while state is not None and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state is not None:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the successor on ``word`` of length ``longest[state] + 1``, cloning if needed."""
        successor = self.moves[state][word]
        if self.longest[successor] == self.longest[state] + 1:
            return successor
        clone = self._add(
            dict(self.moves[successor]), self.link[successor], self.longest[state] + 1
        )
        self.link[successor] = clone
        while state is not None and self.moves[state].get(word) == successor:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone


def _tokenize_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    def is_word_byte(data: np.ndarray) -> np.ndarray:
        return (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data > 0x7F)
        )

    return split_words(pc.ascii_lower(texts), is_word_byte)


def _scan(
    automaton: _SuffixAutomaton, max_gap: int, min_coverage: float, texts: pa.Array
) -> pa.Array:
    """Return the word count and matching spans for each text.

    Only segments whose bigrams all occur in a template are run through the automaton. Every match
    of two or more words lies within such a segment, so this prefilter has no false negatives.
    """
    words, text_offsets = _tokenize_words(texts)
    ids = (
        pc.index_in(words, automaton.vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    candidates = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
    candidates = candidates[
        np.isin(ids[candidates] << 32 | ids[candidates + 1], automaton.neighbours)
    ]
    candidates = candidates[~np.isin(candidates + 1, text_offsets)]
    run_starts = find_run_starts(candidates - np.arange(len(candidates)))
    starts = candidates[run_starts]
    sizes = np.diff(run_starts, append=len(candidates)) + 1
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1

    spans = [[] for _ in range(len(texts))]
    matches_by_text = defaultdict(list)
    segments = np.column_stack(
        [text_indices, starts, sizes, starts - text_offsets[text_indices]]
    )
    for text_idx, start, size, pos in segments.tolist():
        statistics = list(
            automaton.matching_statistics(ids[start : start + size].tolist())
        )
        spans[text_idx] += _find_exact_matches(automaton, statistics, pos)
        if size >= automaton.min_match:
            matches_by_text[text_idx] += _find_maximal_matches(
                automaton, statistics, pos
            )
    for text_idx, matches in matches_by_text.items():
        chains = _chain_matches(matches, max_gap)
        valid_chains = [
            c
            for c in chains
            if c.covered >= min_coverage * automaton.lengths[c.template]
        ]
        spans[text_idx] += _remove_overlaps(valid_chains)

    span_type = pa.struct([(field, pa.int64()) for field in _MatchSpan._fields])
    return to_struct_array(
        n_words=np.diff(text_offsets), spans=pa.array(spans, pa.list_(span_type))
    )


def _find_exact_matches(
    automaton: _SuffixAutomaton, statistics: list, start_pos: int
) -> Iterator[_MatchSpan]:
    for pos, (state, length) in enumerate(statistics, start_pos):
        for template_id in automaton.phrases[state]:
            if (size := automaton.lengths[template_id]) <= length:
                yield _MatchSpan(size, pos - size + 1, pos, template_id, 0, size - 1)


def _find_maximal_matches(
    automaton: _SuffixAutomaton, statistics: list, start_pos: int
) -> Iterator[_MatchSpan]:
    """Yield the longest match per template end position wherever a match cannot be extended."""
    steps = pairwise([*statistics, (_ROOT_STATE, 0)])
    for pos, ((state, length), (_, next_length)) in enumerate(steps, start_pos):
        if next_length <= length >= automaton.min_match:
            sizes = {}
            for suffix in automaton.long_suffixes(state):
                for end in automaton.ends[suffix]:
                    sizes.setdefault(end, min(length, automaton.longest[suffix]))
            for (template_id, end), size in sizes.items():
                yield _MatchSpan(
                    size, pos - size + 1, pos, template_id, end - size + 1, end
                )


def _chain_matches(matches: list[_MatchSpan], max_gap: int) -> list[_MatchSpan]:
    """Return the highest-coverage chain ending at each match. Matches must be in text order."""
    chains = []
    for match in matches:
        best = match
        for chain in reversed(chains):
            if match.first_word - chain.last_word - 1 > max_gap:
                break
            advance = min(
                match.last_word - chain.last_word,
                match.template_last - chain.template_last,
            )
            within_gap = match.template_first - chain.template_last - 1 <= max_gap
            if chain.template == match.template and advance > 0 and within_gap:
                extended = chain._replace(
                    covered=chain.covered + min(match.covered, advance),
                    last_word=match.last_word,
                    template_last=match.template_last,
                )
                best = max(best, extended)
        chains.append(best)
    return chains


def _remove_overlaps(spans: list[_MatchSpan]) -> list[_MatchSpan]:
    selected = []
    for span in sorted(spans, key=lambda span: span.first_word):
        if not selected or span.first_word > selected[-1].last_word:
            selected.append(span)
        elif span.covered > selected[-1].covered:
            selected[-1] = span
    return selected
