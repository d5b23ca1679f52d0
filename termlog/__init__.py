"""termlog: Spark jobs for a term dictionary and an event-log archive.

Two families of batch work live here, each built from DataFrame transformations:

* the term dictionary: merge term files, cluster spellings that differ only by
  case, accents or outer white space, mark the most frequent spelling of each
  cluster as preferred, and export search documents;
* the event-log archive: select a time window of chosen producers from a salted
  wide-column cell table, decode keys and qualifiers, flatten JSON payloads per
  log type, and write tab-separated lines into type/version/year/day folders.

Around them sit analytics over the decoded events and the search index, and
Structured Streaming versions of the main jobs.
"""

__version__ = "0.1.0"
