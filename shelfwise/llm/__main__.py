"""Run a corpus query by name: `python -m shelfwise.llm simhash_components /data/corpus --save /data/groups`."""

from shelfwise.cli import main
from shelfwise.llm.queries import QUERIES

if __name__ == "__main__":
    main(queries={query.__name__: query for query in QUERIES})
