"""DataFrame transformations used to compose the jobs.

Operators that fit on a whole table take the grouping columns ``by``: empty for one global fit, or
``("receiver_id",)`` for one fit per receiver. They scan their input more than once, so pass them
a materialized or checkpointed table.
"""
