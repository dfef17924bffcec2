"""Parse source code and configuration into pairs of a name and the constant assigned to it.

A single lexer covers the common syntaxes, because corpus texts have no language label and often mix several languages
with prose. Constants are propagated in source order through variable references, concatenation and interpolation.
Time and memory are linear in the text length, regardless of how deeply literals nest or how long their values grow.
"""

import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum, auto
from functools import reduce

_NAME_PATTERN = r"[A-Za-z_][\w.-]*+"
_TARGET_PATTERN = re.compile(
    rf"""
    <(?P<element>{_NAME_PATTERN})>                                                      # <name>value</name>
    | (?<![\w.-]) (?:
        --(?P<flag>{_NAME_PATTERN}) [ =] (?!-)                                          # --name value
        | (?:key|name)=["'](?P<attribute>{_NAME_PATTERN})["'] \s+ value=                # key="name" value=
        | {_NAME_PATTERN} \( \s*+ ["'](?P<argument>{_NAME_PATTERN})["'] \s*+ ,                  # define("name", value)
        | (?P<name>{_NAME_PATTERN}) ["']? \]? (?: :[ ][\w&\[\]|]++ (?=[ ]=[ ]) )?       # name, "name", ["name"], name: type
          [ \t]*+ (?P<operator> := | => | <- | \+= | =(?!=) | :(?![:/]) )
    )""",
    re.VERBOSE | re.ASCII,
)
# Every assignment target contains one of these markers, so plain prose can skip lexing entirely.
_ASSIGNMENT_MARKERS = ("=", ":", "<", "(", "--")
_OPERAND_PATTERN = re.compile(
    r"""
    [ \t]*+ (?: \(\s*+ | [|>]-?\n[ \t]++ )?
    (?: [rRbBfFu@]{0,2} (?: (?P<fence>"{3}|'{3}) (?P<block>(?s:.*?)) (?P=fence)
                          | (?P<quote>["'`]) (?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote) )
      | (?![\w.$]++[(\[]) (?P<bare> (?:\$\{[\w.]++\}|[^\s,;&"'`<>()\[\]{}])++ ) )""",
    re.VERBOSE,
)
_CONCAT_OPERATOR_PATTERN = re.compile(
    r"""[ \t]*+ (?: (?:\+|\.\.?|\|\|) [ \t]*+ (?:\\?\n)? | \\\n ) | (?<=["']) [ \t]*+ (?=["'])""",
    re.VERBOSE,
)
_INTERPOLATION_PATTERN = re.compile(r"[$#]?\{([\w.]++)\}|\$(\w++)|%\((\w++)\)s")
_VARIABLE_PATTERN = re.compile(r"\$\w++")
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_.-]*+|[A-Za-z_]\w*+(\.[a-z_]++\d?)++")

# Tracked lengths are capped here, so this value means "at least this long".
_MAX_TRACKED_LENGTH = 255
_BITS_PER_CHAR_CLASS = 128
_NUM_CHAR_CLASSES = 4


class LiteralForm(Enum):
    """The syntax of a literal. A `WORD` is also unquoted, but could be an identifier that the text does not define."""

    QUOTED = auto()
    BARE = auto()
    WORD = auto()


@dataclass(frozen=True, eq=False, slots=True)
class Constant:
    """A literal at `span`, or the concatenation of `parts`. Folding tracks a fixed-size summary, never the value."""

    length: int
    characters: int
    """Bitmask of the characters used. Non-ASCII characters may share a bit."""
    span: tuple[int, int] | None = None
    form: LiteralForm | None = None
    parts: tuple["Constant", ...] = ()

    @property
    def kinds(self) -> int:
        """The number of character classes used, out of uppercase letters, other letters, digits and symbols."""
        return sum(
            bool(
                self.characters >> char_class * _BITS_PER_CHAR_CLASS
                & 2**_BITS_PER_CHAR_CLASS - 1
            )
            for char_class in range(_NUM_CHAR_CLASSES)
        )

    def literals(
        self, score: float, best_scores: dict["Constant", float]
    ) -> Iterator["Constant"]:
        """Yield the component literals and update `best_scores`, skipping any already visited with at least `score`."""
        stack = [self]
        while stack:
            if best_scores.get(constant := stack.pop(), -1) < score:
                best_scores[constant] = score
                stack += constant.parts
                if constant.span and constant.length:
                    yield constant


def parse_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield each name with the constant assigned to it. Assigning a non-constant value clears the name's binding.

    The contents of literals are also parsed, to any depth, because connection strings and URLs embed settings there.
    """
    pending_spans = (
        [(0, len(text))]
        if any(marker in text for marker in _ASSIGNMENT_MARKERS)
        else []
    )
    while pending_spans:
        (pos, end), bindings = pending_spans.pop(), {}
        in_literal = pos > 0
        while target := _TARGET_PATTERN.search(text, pos, end):
            name = _get_target_name(target)
            parts = (
                [bindings[name]]
                if target["operator"] == "+=" and name in bindings
                else []
            )
            pos = target.end()
            for operand in _iter_operands(text, pos, end):
                pos, word = operand.end(), operand["bare"]
                if word is None:
                    pending_spans.append(
                        operand.span("block" if operand["fence"] else "quoted")
                    )
                    parts += _interpolate(
                        text, *pending_spans[-1], LiteralForm.QUOTED, bindings
                    )
                elif (reference := word.removeprefix("$")) in bindings:
                    parts.append(bindings[reference])
                elif not _VARIABLE_PATTERN.fullmatch(word):
                    may_be_name = not (
                        in_literal or _takes_plain_text(target)
                    ) and _IDENTIFIER_PATTERN.fullmatch(word)
                    parts += _interpolate(
                        text,
                        *operand.span("bare"),
                        LiteralForm.WORD if may_be_name else LiteralForm.BARE,
                        bindings,
                    )
                    yield from _parse_chained_assignments(text, *operand.span("bare"))
            if parts:
                bindings[name] = _concat_constants(parts)
                yield name, bindings[name]
            else:
                bindings.pop(name, None)


def _get_target_name(target: re.Match) -> str:
    return next(
        filter(None, target.group("element", "flag", "attribute", "argument", "name"))
    )


def _takes_plain_text(target: re.Match) -> bool:
    """Return whether a bare word is always a literal here: in an XML element, after a flag or in shell `NAME=value`."""
    return (
        bool(target["element"] or target["flag"])
        or target[0] == f"{_get_target_name(target).upper()}="
    )


def _parse_chained_assignments(
    text: str, start: int, end: int
) -> Iterator[tuple[str, Constant]]:
    """Parse assignments inside an unquoted literal such as `a=b=c`, where each name takes all the text after it.

    Values are built right to left, each extending the previous one, which is held as its `first` literal and `rest`.
    """
    targets = [
        (_get_target_name(target), target.end())
        for target in _TARGET_PATTERN.finditer(text, start, end)
    ]
    first, rest = Constant(0, 0, (end, end)), []
    for name, pos in reversed(targets):
        *leading, last = _interpolate(text, pos, first.span[0], LiteralForm.BARE, {})
        merged = _concat_constants([last, first])
        first, *trailing = *leading, Constant(
            merged.length,
            merged.characters,
            (last.span[0], first.span[1]),
            LiteralForm.BARE,
        )
        rest = [_concat_constants(trailing + rest)] if trailing else rest
        if not _VARIABLE_PATTERN.fullmatch(text, pos, end):
            yield name, _concat_constants([first, *rest])


def _iter_operands(text: str, pos: int, end: int) -> Iterator[re.Match]:
    """Yield the operands of the concatenation at `pos`, stopping at a function call or a missing operand."""
    while operand := _OPERAND_PATTERN.match(text, pos, end):
        yield operand
        if not (
            concat_operator := _CONCAT_OPERATOR_PATTERN.match(text, operand.end(), end)
        ):
            return
        pos = concat_operator.end()


def _interpolate(
    text: str, start: int, end: int, form: LiteralForm, bindings: dict[str, Constant]
) -> Iterator[Constant]:
    """Yield a literal's segments, substituting bound placeholders and dropping unbound ones other than `$name`."""
    for placeholder in _INTERPOLATION_PATTERN.finditer(text, start, end):
        value = bindings.get(placeholder[placeholder.lastindex])
        if value or not placeholder[2]:
            yield _make_literal(text, start, placeholder.start(), form)
            yield from [value] if value else []
            start = placeholder.end()
    yield _make_literal(text, start, end, form)


def _make_literal(text: str, start: int, end: int, form: LiteralForm) -> Constant:
    char_mask = reduce(operator.or_, map(_char_bitmask, set(text[start:end])), 0)
    return Constant(
        min(end - start, _MAX_TRACKED_LENGTH), char_mask, (start, end), form
    )


def _char_bitmask(character: str) -> int:
    """Return a character's bit within the bit range of its class. Name separators (`_-./`) do not count as a class."""
    char_class = [
        character.isupper(),
        character.isalpha(),
        character.isdigit(),
        character not in "_-./",
        True,
    ].index(True)
    return (
        1 << char_class * _BITS_PER_CHAR_CLASS + ord(character) % _BITS_PER_CHAR_CLASS
    )


def _concat_constants(parts: list[Constant]) -> Constant:
    if len(parts) == 1:
        return parts[0]
    char_mask = reduce(operator.or_, (part.characters for part in parts))
    return Constant(
        min(sum(part.length for part in parts), _MAX_TRACKED_LENGTH),
        char_mask,
        parts=tuple(parts),
    )
