"""A chat template that escapes control strings to prevent delimiter injection.

    <s>[SYS]...[/SYS][INST]...[/INST][REPLY]...</s>[ROLE]tool[TEXT]...[/ROLE]

A control string inside a text or role is escaped by inserting a backslash after its first character, even if there are
already backslashes there. The escaped value contains no control strings, and removing one backslash restores the
original. All other text is unchanged.
"""

import re
from collections.abc import Iterator

from termtally.errors import InvalidInputError

START = "<s>"
TRAINED_ROLE = "assistant"

_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    TRAINED_ROLE: ("[REPLY]", "</s>"),
}
_OTHER_ROLE = "[ROLE]"
_OTHER_TEXT = "[TEXT]"
_OTHER_END = "[/ROLE]"
_ROLE_BY_DELIMITERS = {
    delimiters: role for role, delimiters in _ROLE_DELIMITERS.items()
}

CONTROL_STRINGS = (
    START,
    *(delimiter for pair in _ROLE_DELIMITERS.values() for delimiter in pair),
    _OTHER_ROLE,
    _OTHER_TEXT,
    _OTHER_END,
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
    for control in CONTROL_STRINGS
)
_TO_ESCAPE = re.compile(f"({_CONTROL_START_PATTERN})")
_ESCAPED = re.compile(rf"({_CONTROL_START_PATTERN})\\")


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return the turn's opening delimiter, escaped text and closing delimiter."""
    opening, closing = _ROLE_DELIMITERS.get(role) or (
        _OTHER_ROLE + escape(role) + _OTHER_TEXT,
        _OTHER_END,
    )
    return opening, escape(text), closing


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a formatted conversation, or in a chunk of whole turns."""
    leading_text, *tokens = _CONTROL_PATTERN.split(formatted.removeprefix(START))
    fields = zip(tokens[::2], tokens[1::2])
    for opening, text in fields:
        closing, trailing_text = next(fields, (None, ""))
        role = _ROLE_BY_DELIMITERS.get((opening, closing))
        if (opening, closing) == (_OTHER_ROLE, _OTHER_TEXT) and next(fields, None) == (
            _OTHER_END,
            "",
        ):
            role = unescape(text)
            text = trailing_text
            trailing_text = ""
        if role is None or trailing_text:
            raise InvalidInputError(
                f"the turn that starts with {opening} is not well formed"
            )
        yield role, unescape(text)
    if leading_text:
        raise InvalidInputError("there is text outside the turns")
