"""The command line of the corpus reports: `python -m tallywatch.llm list`."""

from tallywatch.cli import main
from tallywatch.llm.corpus import CORPUS_TABLES
from tallywatch.llm.queries import REPORTS

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS}, tables=CORPUS_TABLES)
