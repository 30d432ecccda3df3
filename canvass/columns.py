"""Names of the key columns that most tables share."""

JOB_ID_COL = "job_global_id"
CANDIDATE_ID_COL = "candidate_id"
PAIR_KEY_COLS = [JOB_ID_COL, CANDIDATE_ID_COL]

# Composite key of a send: the run, the job and the position in that job's candidate list.
SEND_KEY_COLS = ["run_id", JOB_ID_COL, "pos"]

# Sender and CC recipients of a job's notifications.
ROUTING_COLS = ["sent_by", "name", "cc"]
