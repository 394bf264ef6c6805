"""Structured Streaming jobs: the write-time checks and audits run
continuously over arriving rows, with checkpoints so a restart resumes
where it stopped and repeats nothing."""
