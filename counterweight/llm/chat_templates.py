"""Chat templates, with escaping that prevents message text from being interpreted as template markup."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

_ESCAPE_PREFIX = r"\u{"
_ESCAPE_PATTERN = re.compile(r"\\u\{([0-9a-f]+)\}")
_UNSAFE_ROLE_CHARS = re.compile(r"[^\w-]")


class Turn(NamedTuple):
    role: str
    text: str


class ChatTemplate:
    r"""A deterministic function that renders turns as text, and the ``control_strings`` reserved for its markup.

    When a control string occurs in a turn's text, its first character is escaped, e.g. as ``\u{3c}``. The same applies
    to a backslash that would look like such an escape, and to a trailing partial control string that the following
    markup could complete. All other text is unchanged.

    ``refusals`` are the exception types that ``render`` raises to reject its input, e.g. when roles don't alternate.
    Any other exception is treated as a template bug and fails the job.
    """

    def __init__(
        self,
        render: Callable[[Sequence[Turn]], str],
        control_strings: Sequence[str] = (),
        refusals: Sequence[type[Exception]] = (),
    ) -> None:
        if any(
            not token or "\\" in token or token[0] in "u{}0123456789abcdef"
            for token in control_strings
        ):
            raise ValueError(
                "A control string can't be empty, hold a backslash or start with a part of an escape"
            )
        self.render = render
        self.control_strings = tuple(control_strings)
        self.refusals = tuple(refusals)
        patterns = [
            re.escape(text[0]) + f"(?={re.escape(text[1:])})"
            for text in (_ESCAPE_PREFIX, *control_strings)
        ]
        prefixes = {
            token[:length]
            for token in control_strings
            for length in range(1, len(token))
        }
        patterns += [
            re.escape(text[0]) + rf"(?={re.escape(text[1:])}\Z)"
            for text in sorted(prefixes)
        ]
        self._unsafe_in_text = re.compile("|".join(patterns))
        self._unsafe_in_role = re.compile(
            "|".join([_UNSAFE_ROLE_CHARS.pattern, *patterns])
        )

    def escape(self, turn: Turn) -> Turn:
        """Escape a turn for ``render``. In the role, only letters, digits, ``_`` and ``-`` are left unescaped."""
        return Turn(
            self._unsafe_in_role.sub(_escape_char, turn.role),
            self._unsafe_in_text.sub(_escape_char, turn.text),
        )


def _escape_char(character: re.Match) -> str:
    return f"{_ESCAPE_PREFIX}{ord(character[0]):x}}}"


def unescape(text: str) -> str:
    """Decode the escape sequences in a role or text."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


class TaggedTemplate(ChatTemplate):
    """A reversible template that wraps each turn in opening and closing tags, with the role on the first line."""

    def __init__(self, open_tag: str = "<turn>", close_tag: str = "</turn>") -> None:
        def render(turns: Sequence[Turn]) -> str:
            return "".join(
                [f"{open_tag}{role}\n{text}{close_tag}\n" for role, text in turns]
            )

        super().__init__(render, (open_tag, close_tag))

    def parse(self, formatted: str) -> list[Turn]:
        """Parse formatted text back into the original turns."""
        open_tag, close_tag = self.control_strings
        *turns, remainder = formatted.split(f"{close_tag}\n")
        if remainder or not all(
            turn.startswith(open_tag) and "\n" in turn for turn in turns
        ):
            raise ValueError(
                f"Not a sequence of turns between {open_tag} and {close_tag}"
            )
        return [
            Turn(*map(unescape, turn.removeprefix(open_tag).split("\n", 1)))
            for turn in turns
        ]


TURN_TAGS = TaggedTemplate()
CHAT_ML = TaggedTemplate("<|im_start|>", "<|im_end|>")
