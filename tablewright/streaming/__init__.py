"""Real-time refresh with Structured Streaming.

All writers are returned unstarted. Set a trigger and call `start()` to run one continuously, or pass it to
`run_available_now` to process the available data and stop. Either way it resumes from its checkpoint.
"""
