"""Tables maintained incrementally with Structured Streaming.

Each function takes a streaming DataFrame and returns a ``LiveTable``. Rows can arrive years late and
must still be processed, so there are no watermarks; the history needed for corrections is stored in
tables rather than executor memory. Results do not depend on arrival order or batch boundaries, and
replaying a batch after a restart is idempotent.
"""
