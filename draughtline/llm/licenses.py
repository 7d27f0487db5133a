"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), using only built-in Spark functions.

Each known sentence and each rule is encoded as a single character, and unrecognised sentences as a full stop. This
reduces a document to a short string and a rule to a regular expression over that string. When a sentence combines
several licences, their expression is enclosed in square brackets.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import groupby
from operator import attrgetter, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.llm import license_rules as notices
from draughtline.llm.columns import let, sanitize_utf8
from draughtline.llm.license_expressions import (
    SPDX_TAG_PATTERN,
    effective_license,
    most_restrictive,
    parse_spdx_expression,
)
from draughtline.llm.license_rules import (
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
    SentencePattern,
)

OUTPUT_COLUMNS = ("license", "licenses", "license_category", "license_sentences")

# Notices are hard-wrapped, so a single newline doesn't end a sentence. Nor do the dots in "v. 2.0" and "Inc. and".
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)(?!(?<=\binc\.) and\b)\s|\n[^\S\n]*\n"
# Matches a field such as "License: MIT", but not the end of a phrase such as "driving license:".
_LICENSE_FIELD_PATTERN = (
    r"""licens(?<![\p{L}\p{N}][ -]?licens)es?["']?[ \t]*[:=]([^\n]*)"""
)
_GRANT_KEYWORDS = ("under", "subject", "governed", "licens")
# Filler words allowed between the items in a list of licence titles.
_LIST_FILLER_PATTERN = r"(?: (?:licenses?|only|international|unported|at your option|under|the terms of|the|an?)\b)*+"
_MAX_NOTICE_LENGTH = 40

# Codes come from the Unicode Private Use Area, so they never occur in a normalised sentence.
_FIRST_SENTENCE_CODE = 0xE000
_FIRST_RULE_CODE = 0xF000
_SENTENCE_CODE = r"[\x{E000}-\x{EFFF}]"
_RULE_CODE = r"[\x{F000}-\x{F8FF}]"


def scan_licenses(
    docs: DataFrame,
    sentences: Sequence[SentencePattern] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Add columns describing the licences declared in each text.

    The whole text is split into normalised sentences, and ``license_sentences`` lists the recognised ones in order.
    The rules are then applied to that sequence in turn. ``licenses`` holds the distinct licences in order of
    appearance. ``license`` is the effective licence to filter on, and ``license_category`` is its category. The most
    restrictive licence wins, except that a choice such as "MIT or GPL" resolves to its least restrictive option. Ties
    go to the first.

    Negated grants are ignored. "All rights reserved" applies unless the same notice grants a licence to the whole work.

    Texts without a notice, including null and empty ones, get empty arrays and nulls. Duplicate rows get the same
    result, and existing columns with the output names are overwritten. No shuffle is required.
    """
    names = list(
        dict.fromkeys(
            [
                notices.OWN_GRANT,
                notices.UNLISTED_ID,
                *(sentence.name for sentence in sentences),
            ]
        )
    )
    codes = {
        name: chr(_FIRST_SENTENCE_CODE + index) for index, name in enumerate(names)
    }
    decode_license = _make_decoder(
        _FIRST_RULE_CODE, [rule.license for rule in rules], "string"
    )
    decode_category = _make_decoder(
        _FIRST_RULE_CODE, [rule.category for rule in rules], "string"
    )
    permissiveness = _make_decoder(
        _FIRST_RULE_CODE,
        [notices.CATEGORIES.index(rule.category) for rule in rules],
        "int",
    )

    def detect_licenses(sequence: Column) -> Column:
        def decode_matches(rule_codes: Column) -> Column:
            statements = _extract_all(rule_codes, rf"(?<=\[)[^\]]+|{_RULE_CODE}")
            effective_code = most_restrictive(
                F.transform(
                    statements,
                    lambda statement: effective_license(statement, permissiveness),
                ),
                permissiveness,
            )
            license_names = F.array_distinct(
                F.transform(_extract_all(rule_codes, _RULE_CODE), decode_license)
            )
            sentence_names = F.transform(
                _extract_all(sequence, _SENTENCE_CODE),
                _make_decoder(_FIRST_SENTENCE_CODE, names, "string"),
            )

            def build_output_struct(code: Column) -> Column:
                values = (
                    decode_license(code),
                    license_names,
                    decode_category(code),
                    sentence_names,
                )
                return F.struct(
                    *(
                        value.alias(name)
                        for name, value in zip(OUTPUT_COLUMNS, values, strict=True)
                    )
                )

            return let(effective_code, build_output_struct)

        return let(_apply_rules(sequence, rules, codes), decode_matches)

    input_df = docs.drop(*OUTPUT_COLUMNS)
    return input_df.select(
        "*",
        F.inline(F.array(let(_encode_sentences(sentences, codes), detect_licenses))),
    )


def _encode_sentences(
    sentences: Sequence[SentencePattern], codes: dict[str, str]
) -> Column:
    """Encode the ``text`` column as a string of sentence codes."""
    titles = [spec for spec in sentences if spec.kind == notices.TITLE]
    non_titles = sorted(
        (spec for spec in sentences if spec.kind != notices.TITLE),
        key=attrgetter("cue"),
    )
    spdx_codes = {title.name: codes[title.name] for title in titles}
    cues = sorted(
        {*(spec.cue for spec in non_titles), *(_GRANT_KEYWORDS if titles else ())}
    )

    def encode_sentence(sentence: Column) -> Column:
        def encode_matches(variants: Column) -> Column:
            matches = F.array_append(
                _match_known_patterns(variants, non_titles, codes),
                _match_grant(variants.affirmed, titles, codes),
            )
            return F.concat_ws(
                "", F.sort_array(F.filter(matches, lambda match: match.at > 0))["code"]
            )

        normalised = _normalise_sentence(sentence)
        non_negated = _normalise_sentence(
            F.regexp_replace(sentence, notices.NEGATION_PATTERN, " not ")
        )
        spdx_expression = parse_spdx_expression(
            sentence, spdx_codes, codes[notices.UNLISTED_ID]
        )
        matched_codes = F.when(
            sentence.rlike(f"^{SPDX_TAG_PATTERN}"),
            _encode_statement(spdx_expression, F.lit(True), codes),
        ).otherwise(
            let(
                F.struct(normalised.alias("whole"), non_negated.alias("affirmed")),
                encode_matches,
            )
        )
        unmatched_code = F.when(sentence.rlike(r"\p{L}"), ".").otherwise("")
        return F.when(
            _contains_any(sentence, cues), F.regexp_replace(matched_codes, "^$", ".")
        ).otherwise(unmatched_code)

    def encode_text(text: Column) -> Column:
        # SPDX tags and licence fields end at the line break, so split them into separate sentences.
        delimited = F.regexp_replace(text, rf"{SPDX_TAG_PATTERN}[^\n]*", "\n\n$0\n\n")
        delimited = F.regexp_replace(
            delimited, _LICENSE_FIELD_PATTERN, "\n\noffered under $1\n\n"
        )
        parts = F.split(
            F.when(text.contains("licens"), delimited).otherwise(text),
            rf"(?:{_SENTENCE_END_PATTERN})\s*",
        )
        encoded = F.regexp_replace(
            F.concat_ws("", F.transform(parts, encode_sentence)), r"\.+", "."
        )
        return F.when(_contains_any(text, cues), encoded).otherwise("")

    return let(
        F.replace(F.lower(sanitize_utf8()), F.lit("licenc"), F.lit("licens")),
        encode_text,
    )


def _match_known_patterns(
    variants: Column, sentences: Sequence[SentencePattern], codes: dict[str, str]
) -> Column:
    """Return the match position (0 if none) and code of each clause or claim pattern whose cue is present."""

    def match_pattern(spec: SentencePattern) -> Column:
        text = variants.affirmed if spec.kind == notices.CLAIM else variants.whole
        position = F.regexp_instr(text, F.lit(rf"\b(?:{spec.pattern})\b"))
        return F.struct(position.alias("at"), F.lit(codes[spec.name]).alias("code"))

    specs_by_cue = groupby(sentences, attrgetter("cue"))
    matches_by_cue = [
        F.when(variants.whole.contains(cue), F.array(*map(match_pattern, specs)))
        for cue, specs in specs_by_cue
    ]
    return F.flatten(
        F.array_compact(
            F.array(*matches_by_cue).cast("array<array<struct<at: int, code: string>>>")
        )
    )


def _match_grant(
    sentence: Column, titles: Sequence[SentencePattern], codes: dict[str, str]
) -> Column:
    """Return the position of a sentence's grant phrase and the encoded expression of the titles that follow it."""
    encoded = _apply_replacements(
        sentence,
        [
            (title.cue, rf"\b(?:{title.pattern})\b", codes[title.name])
            for title in titles
        ],
    )
    title_list = F.regexp_extract(
        encoded, f"{notices.GRANT_PATTERN} ({_SENTENCE_CODE}.*)", 1
    )
    with_operators = F.regexp_replace(
        title_list,
        f"(?<={_SENTENCE_CODE}){_LIST_FILLER_PATTERN} or{_LIST_FILLER_PATTERN} (?={_SENTENCE_CODE})",
        "|",
    )
    # In prose, "or" binds only adjacent titles. Any other licence mentioned is combined with AND.
    grouped = F.regexp_replace(
        with_operators, rf"{_SENTENCE_CODE}(?:\|{_SENTENCE_CODE})++", "($0)"
    )
    expression = F.regexp_replace(grouped, r"[\p{L}\p{N} ]", "")
    statement = _encode_statement(
        expression,
        sentence.rlike(notices.WHOLE_WORK_PATTERN + notices.GRANT_PATTERN),
        codes,
    )
    grant_position = F.regexp_instr(sentence, F.lit(notices.GRANT_PATTERN))
    return let(
        grant_position,
        lambda position: F.struct(
            position.alias("at"), F.when(position > 0, statement).alias("code")
        ),
    )


def _encode_statement(
    expression: Column, covers_whole_work: Column, codes: dict[str, str]
) -> Column:
    replacement = F.when(covers_whole_work, f"{codes[notices.OWN_GRANT]}$0").otherwise(
        "$0"
    )
    return F.regexp_replace(
        F.regexp_replace(expression, "..+", "[$0]"), F.lit(".+"), replacement
    )


def _apply_rules(
    sequence: Column, rules: Sequence[LicenseRule], codes: dict[str, str]
) -> Column:
    """Replace the sentence codes matched by each rule with that rule's code, and drop unmatched sentences."""

    def compile_rule(index: int, rule: LicenseRule) -> tuple[str, str, str]:
        names = rule.sentences.split()
        exclusions = "".join(map(codes.get, rule.unless_beside.split()))
        wildcard = f"[^{_RULE_CODE[1:-1]}]*?"
        parts = (
            (
                wildcard
                if name == "..."
                else codes[name.rstrip("?")] + "?" * name.endswith("?")
            )
            for name in names
        )
        pattern = r"\.?".join(parts)
        if exclusions:
            pattern = f"(?<![{exclusions}][^.]{{0,{_MAX_NOTICE_LENGTH}}}){pattern}(?![^.]{{0,{_MAX_NOTICE_LENGTH}}}[{exclusions}])"
        return (
            next(codes[name] for name in names if name in codes),
            pattern,
            chr(_FIRST_RULE_CODE + index),
        )

    def drop_redundant_fallbacks(rule_codes: Column) -> Column:
        fallback_codes = "".join(
            chr(_FIRST_RULE_CODE + index)
            for index, rule in enumerate(rules)
            if rule.fallback
        )
        primary_codes = F.translate(rule_codes, fallback_codes, "")
        return F.when(primary_codes.rlike(_RULE_CODE), primary_codes).otherwise(
            rule_codes
        )

    replaced = _apply_replacements(
        sequence, [compile_rule(*indexed_rule) for indexed_rule in enumerate(rules)]
    )
    rule_codes = let(
        F.regexp_replace(replaced, rf"{_SENTENCE_CODE}|\.", ""),
        drop_redundant_fallbacks,
    )
    return F.when(sequence.rlike(_SENTENCE_CODE), rule_codes).otherwise("")


def _apply_replacements(text: Column, steps: list[tuple[str, str, str]]) -> Column:
    """Apply (cue, pattern, replacement) steps in order. A pattern is compiled only when its cue is present."""

    def apply_step(acc: Column, step: Column) -> Column:
        return F.when(
            acc.contains(step[0]), F.regexp_replace(acc, step[1], step[2])
        ).otherwise(acc)

    return F.aggregate(_array_literal(steps, "array<string>"), text, apply_step)


def _normalise_sentence(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))


def _contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(or_, (text.contains(substring) for substring in substrings))


def _extract_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _make_decoder(
    first_code: int, values: list, element_type: str
) -> Callable[[Column], Column]:
    lookup = _array_literal(values, element_type)
    return lambda code: F.get(lookup, F.ascii(code) - first_code)


def _array_literal(values: list, element_type: str) -> Column:
    """Build a large array from a single JSON literal, which Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
