"""Structured Streaming jobs that update tables as files arrive in the input directory.

By default, a job processes all available files and returns. Rerunning it with the same
``output_dir`` resumes from its checkpoint. With ``every``, it keeps running at that interval.
No job sets a watermark, because readings can arrive days late and must not be dropped.
"""
