"""Hostel jobs: each public function takes ``(spark, folder)`` (plus
keyword parameters), reads the tables it needs from ``folder`` and returns
the result as a DataFrame.  Jobs that change data also write their next
state below the session's shared folder."""
