"""Readers: input tables, recorded line files, replayed file streams and sockets."""
