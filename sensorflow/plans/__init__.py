"""Complete jobs: each takes a session and the folder holding the input tables and
returns the result as a DataFrame.  Jobs that write (ingest, merge, clustering,
exports) put their tables in a new folder under the session's checkpoint folder."""
