"""A search index that is stored once, searched again and again, and kept up to date.

The index is an inverted one: a table of (doc_type, field, term, doc_key) in which all
documents of a term lie together, so that a search opens the files of its terms only.
Beside it lie the albums and performers as they were indexed. They tell which documents a
new delivery has changed, and which entries those had.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom import schemas
from keyloom.operators.staging import Staging
from keyloom.plans import music
from keyloom.plans.search import album_index, performer_index, search_term_index
from keyloom.sources import deliveries
from keyloom.sources.parts import PartedTable, when_changed
from keyloom.sources.store import TableStore

ENTRIES = schemas.struct(*[(c, schemas.STRING) for c in ("doc_type", "field", "term", "doc_key")])

DEFAULT_PERFORMER_TERM = "Ensemble"
DEFAULT_STATUS = "Official"
DEFAULT_YEARS = (1990, 1999)


@dataclass(frozen=True)
class SearchIndex:
    """The stored index in ``store``."""

    store: TableStore

    @property
    def entries(self) -> PartedTable:
        return PartedTable(self.store, "search_entries", ENTRIES, tuple(ENTRIES.names),
                           placed_by=("doc_type", "field", "term"))

    @property
    def albums(self) -> PartedTable:
        return PartedTable(self.store, "searched_albums", schemas.ALBUMS, ("title",))

    @property
    def performers(self) -> PartedTable:
        return PartedTable(self.store, "searched_performers", schemas.PERFORMERS, ("name",))

    def build(self, albums: DataFrame, performers: DataFrame) -> None:
        """Index all documents anew."""
        self.entries.fill(search_term_index(albums, performers))
        self.albums.fill(albums)
        self.performers.fill(performers)

    def refresh(self, spark: SparkSession, albums: DataFrame, performers: DataFrame) -> None:
        """Bring the index up to date with these documents, touching the entries of changed ones only.

        The documents are written after their entries: a run that was cut off finds them
        changed again, and repeats what may be missing.
        """
        for table, given, entries_of in (
                (self.albums, albums, album_index), (self.performers, performers, performer_index)):
            staging = Staging(spark)
            keys = staging.write(table.changed_keys(spark, given), "keys")
            if keys.isEmpty():
                continue
            old = staging.write(table.fetch(spark, keys), "old")
            new = staging.write(given.join(keys, list(table.key), "left_semi"), "new")
            self.entries.replace(spark, entries_of(old), entries_of(new))
            table.replace(spark, keys, new)

    def documents_with(self, spark: SparkSession, doc_type: str, field: str, terms: Sequence[str]) -> DataFrame:
        """doc_key of the documents that have any of ``terms`` in ``field``: whole terms, case-sensitive."""
        found = [self.entries.lookup(spark, doc_type, field, term) for term in terms]
        every = found[0]
        for entries in found[1:]:
            every = every.unionByName(entries)
        return every.select("doc_key").distinct()

    def find_albums(self, spark: SparkSession, performer_term: str, status: str, years: tuple[int, int]) -> DataFrame:
        """(title, performer, year) of albums that meet all three conditions; both years are included."""
        texts = [str(year) for year in range(years[0], years[1] + 1)]
        if not texts:
            return self.albums.read(spark).select("title", "performer", "year").limit(0)
        conditions = [("performer", [performer_term]), ("status", [status]), ("year", texts)]
        hits = None
        for field, terms in conditions:
            found = self.documents_with(spark, "album", field, terms)
            hits = found if hits is None else hits.unionByName(found)
        # What the conditions have in common: each gives a document once.
        common = hits.groupBy("doc_key").agg(F.count("*").alias("n")).where(F.col("n") == len(conditions))
        keys = Staging(spark).write(common.select(F.col("doc_key").alias("title")), "titles")
        return self.albums.fetch(spark, keys).select("title", "performer", "year")


def run_search_albums_combined(spark: SparkSession, folder: str, store: TableStore | None = None,
                               performer_term: str = DEFAULT_PERFORMER_TERM, status: str = DEFAULT_STATUS,
                               years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Albums by a word of their performer, status and years, from the stored search index.

    The index is built for the first search and refreshed when a delivery has changed since.
    """
    index = SearchIndex(store or TableStore.for_folder(spark, folder))

    def follow() -> None:
        documents = music.loaded_albums(spark, folder), music.loaded_performers(spark, folder)
        if index.store.exists(spark, index.entries.name):
            index.refresh(spark, *documents)
        else:
            index.build(*documents)

    state = deliveries.fingerprint(spark, folder, "albums", "performers")
    when_changed(spark, index.store, "search_state", state, follow)
    return index.find_albums(spark, performer_term, status, years)


# ---------------------------------------------------------------- expected-result SQL

SEARCH_ALBUMS_COMBINED_DUCKDB_SQL = rf"""
SELECT title, performer, year FROM ({music.LOADED_ALBUMS_DUCKDB_SQL})
WHERE list_contains(regexp_extract_all(performer, '[\p{{L}}\p{{M}}\p{{Nd}}]+'), '{DEFAULT_PERFORMER_TERM}')
  AND status = '{DEFAULT_STATUS}' AND year BETWEEN {DEFAULT_YEARS[0]} AND {DEFAULT_YEARS[1]}
"""
