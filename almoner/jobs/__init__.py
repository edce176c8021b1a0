"""Self-contained jobs: each takes a session and a folder of input tables, and returns its result.

A job never changes that folder. Whatever it stores goes to a warehouse of its own in scratch space, so
jobs suit extracts, rehearsals and what-if runs. To work on a lasting warehouse, call the same library
functions with it, or use the command line.
"""
