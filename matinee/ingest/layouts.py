"""Layouts of the five file kinds in a delivery."""

from dataclasses import dataclass

from matinee.sources.tables import PRIMARY_KEYS, SCHEMAS


@dataclass(frozen=True)
class Layout:
    """Layout of one file kind. Its fields map to the target table's columns by position."""

    kind: str
    table: str

    @property
    def fields(self) -> dict[str, str]:
        """Mapping of field name to data type, in file order."""
        return dict(column.split() for column in SCHEMAS[self.table].split(","))

    @property
    def key(self) -> tuple[str, ...]:
        """Primary key columns, if any. The key must be non-null and unique within a delivery."""
        return PRIMARY_KEYS.get(self.table, ())


RATING = Layout("rating", "ratings")
TAG = Layout("tag", "movie_tags")
MOVIE = Layout("movie", "movies")
GENOME_TAGS = Layout("genome_tags", "genome_tags")
GENOME_SCORES = Layout("genome_scores", "genome_scores")
LAYOUTS = (RATING, TAG, MOVIE, GENOME_TAGS, GENOME_SCORES)
