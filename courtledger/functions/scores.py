"""Reading scores such as ``6-4 6-7(5) [10-7]`` or ``6-1 2-0 RET``, which are written from the winner's side."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_extract_all,
    regexp_substr,
    substring_index,
    when,
)

_GAMES_PATTERN = "[0-9]{1,2}-[0-9]{1,2}"
_SET_PATTERN = (
    rf"(?:{_GAMES_PATTERN}(?:\([0-9]{{1,2}}\))?|\[{_GAMES_PATTERN}\])(?![^ ])"
)
_TOKEN_START_PATTERN = "(?<![^ ])"


def set_texts(score: Column | str) -> Column:
    """Extract the space-separated tokens that are set scores, in order."""
    return regexp_extract_all(score, lit(_TOKEN_START_PATTERN + _SET_PATTERN), 0)


def ending(score: Column | str) -> Column:
    """Return the first token that is not a set score, such as ``RET``, or null if there is none."""
    return regexp_substr(score, lit(f"{_TOKEN_START_PATTERN}(?!{_SET_PATTERN})[^ ]+"))


def parse_set_fields(set_text: Column) -> dict[str, Column]:
    """Parse a set score into each player's games, the tiebreak points and a match tiebreak flag."""
    stripped = btrim(set_text, lit("[])"))
    games = substring_index(stripped, "(", 1)
    return {
        "winner_games": substring_index(games, "-", 1).cast("int"),
        "loser_games": substring_index(games, "-", -1).cast("int"),
        "tiebreak_points": when(
            set_text.endswith(")"), substring_index(stripped, "(", -1).cast("int")
        ),
        "match_tiebreak": set_text.startswith("["),
    }
