"""Glob matching compatible with Spark's readers, for tasks that traverse a directory tree themselves."""

import re
from collections.abc import Iterator

# Matches an escaped character, a character class, or any single character.
_TOKEN_PATTERN = re.compile(r"\\.|\[(?:\\.|[^\]])+\]|.", re.DOTALL)
_WILDCARDS = {"*": "[^/]*", "?": "[^/]"}
_DESCENDANTS_PATTERN = "(?:/.*)?"


class Glob:
    """A glob relative to a literal ``root``. Supports ``*``, ``?``, ``[a-z]``, ``[!a]``, ``[^a]`` and ``{a,b/c}``."""

    def __init__(self, root: str, pattern: str) -> None:
        alternatives = [
            _to_segment_regexes(tokens)
            for tokens in _expand_braces(_TOKEN_PATTERN.findall(pattern))
        ]
        full_regexes = (
            "".join(f"/{segment}" for segment in segments) + _DESCENDANTS_PATTERN
            for segments in alternatives
        )
        prefix_regexes = (
            "".join(f"(?:/{segment}" for segment in segments)
            + _DESCENDANTS_PATTERN
            + ")?" * len(segments)
            for segments in alternatives
        )
        root_regex = re.escape(root.rstrip("/"))
        self._whole, self._begun = (
            re.compile(f"{root_regex}(?:{'|'.join(regexes)})", re.DOTALL)
            for regexes in (full_regexes, prefix_regexes)
        )

    def covers(self, path: str) -> bool:
        """Return whether the path or one of its ancestors matches the pattern."""
        return bool(self._whole.fullmatch(path))

    def reaches(self, directory: str) -> bool:
        """Return whether the directory could contain a path that ``covers`` accepts."""
        return bool(self._begun.fullmatch(directory))


def _expand_braces(tokens: list[str]) -> Iterator[list[str]]:
    """Yield a token list for every combination of brace alternatives."""
    if "{" not in tokens:
        yield tokens
        return
    delimiter_indices, depth = [tokens.index("{")], 0
    for index in range(delimiter_indices[0], len(tokens)):
        depth += (tokens[index] == "{") - (tokens[index] == "}")
        if (depth, tokens[index]) == (1, ","):
            delimiter_indices.append(index)
        elif not depth:
            for start, end in zip(delimiter_indices, [*delimiter_indices[1:], index]):
                yield from _expand_braces(
                    tokens[: delimiter_indices[0]]
                    + tokens[start + 1 : end]
                    + tokens[index + 1 :]
                )
            return
    raise ValueError(f"A brace isn't closed in {''.join(tokens)}")


def _to_segment_regexes(tokens: list[str]) -> list[str]:
    """Convert glob tokens to one regular expression per path segment."""
    segments = [""]
    for token in tokens:
        if token == "/":
            segments.append("")
        elif token[0] + token[-1] == "[]":
            segments[-1] += "(?!/)" + re.sub(r"^\[!", "[^", token)
        else:
            segments[-1] += _WILDCARDS.get(token, re.escape(token[-1]))
    return list(filter(None, segments))
