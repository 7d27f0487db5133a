"""Parse SPDX licence expressions and resolve AND/OR combinations to the effective licence.

An encoded expression is a string with one character per licence, ``|`` for OR, and parentheses. Adjacent licences are
implicitly joined by AND, which has higher precedence than OR, as in SPDX.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from draughtline.llm.columns import let

SPDX_TAG_PATTERN = r"spdx-license-identifier[ \t]*:"

_ID_PATTERN = r"[a-z0-9]+(?:[.:-][a-z0-9]+)*+\+?"
_TERM_PATTERN = rf"[( \t]*{_ID_PATTERN}[) \t]*"
# Commas and slashes aren't valid SPDX, but are common. They are conservatively treated as AND.
_EXPRESSION_PATTERN = rf"{SPDX_TAG_PATTERN}({_TERM_PATTERN}(?:(?:(?:and|or|with)\b|[,/]){_TERM_PATTERN})*+)"


def parse_spdx_expression(
    line: Column, codes: Mapping[str, str], unlisted_code: str
) -> Column:
    """Return the encoded expression of the SPDX tag in a lowercase line, or an empty string if there is none.

    ``codes`` maps known SPDX ids to their codes, and any other id gets ``unlisted_code``. WITH exceptions are dropped
    because they can only make a licence more permissive.
    """
    token_codes = {name.lower(): code for name, code in codes.items()} | {
        "(": "(",
        ")": ")",
        "or": "|",
        "and": "",
    }
    code_lookup = F.map_from_arrays(
        F.lit(list(token_codes)), F.lit(list(token_codes.values()))
    )

    def encode_token(token: Column) -> Column:
        variants = F.replace(token, F.lit("+"), F.lit("-or-later")), F.regexp_replace(
            token, r"-only$|\+$", ""
        )
        return F.coalesce(
            *(F.try_element_at(code_lookup, variant) for variant in variants),
            F.lit(unlisted_code),
        )

    expression = F.regexp_replace(
        F.regexp_extract(line, _EXPRESSION_PATTERN, 1),
        rf"(?<![-\w])with[ \t]+{_ID_PATTERN}",
        "",
    )
    return F.concat_ws(
        "",
        F.transform(
            F.regexp_extract_all(expression, F.lit(f"[()]|{_ID_PATTERN}"), 0),
            encode_token,
        ),
    )


def effective_license(
    expression: Column, permissiveness: Callable[[Column], Column]
) -> Column:
    """Evaluate an encoded expression, taking the most restrictive licence for AND and the most permissive for OR.

    Ties go to the first licence. If the parentheses are unbalanced, all licences are treated as joined by AND.
    """

    def more_permissive(left: Column, right: Column) -> Column:
        return F.when(
            left.isNull() | (permissiveness(right) > permissiveness(left)), right
        ).otherwise(left)

    def make_frame(
        best_term: Column | None = None, current_term: Column | None = None
    ) -> Column:
        """Build the stack frame for one nesting level: the best completed OR operand and the one being parsed."""
        return F.struct(F.lit(best_term), F.lit(current_term)).cast(
            "struct<chosen: string, applying: string>"
        )

    def resolve_frame(frame: Column) -> Column:
        return more_permissive(frame.chosen, frame.applying)

    def consume_token(stack: Column, token: Column) -> Column:
        top, parent = F.get(stack, 0), F.get(stack, 1)

        def pop_and_push(frame: Column, pop_count: int) -> Column:
            return F.concat(
                F.array(frame), F.slice(stack, pop_count + 1, F.size(stack))
            )

        reduced_stack = pop_and_push(
            make_frame(
                parent.chosen,
                _more_restrictive(parent.applying, resolve_frame(top), permissiveness),
            ),
            2,
        )
        return (
            F.when(token == "(", pop_and_push(make_frame(), 0))
            .when(token == ")", F.when(parent.isNotNull(), reduced_stack))
            .when(token == "|", pop_and_push(make_frame(resolve_frame(top)), 1))
            .otherwise(
                pop_and_push(
                    make_frame(
                        top.chosen,
                        _more_restrictive(top.applying, token, permissiveness),
                    ),
                    1,
                )
            )
        )

    def evaluate_tokens(tokens: Column) -> Column:
        result = F.aggregate(
            tokens,
            F.array(make_frame()),
            consume_token,
            lambda stack: F.when(F.size(stack) == 1, resolve_frame(stack[0])),
        )
        return F.coalesce(
            result,
            most_restrictive(F.array_except(tokens, F.lit([*"(|)"])), permissiveness),
        )

    return let(F.regexp_extract_all(expression, F.lit("."), 0), evaluate_tokens)


def most_restrictive(
    licenses: Column, permissiveness: Callable[[Column], Column]
) -> Column:
    """Return the most restrictive licence in an array, or null if it is empty. Ties go to the first."""
    return F.aggregate(
        licenses,
        F.lit(None).cast("string"),
        lambda acc, code: _more_restrictive(acc, code, permissiveness),
    )


def _more_restrictive(
    left: Column, right: Column, permissiveness: Callable[[Column], Column]
) -> Column:
    return F.when(
        left.isNull() | (permissiveness(right) < permissiveness(left)), right
    ).otherwise(left)
