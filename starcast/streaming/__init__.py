"""Jobs that update tables incrementally as data arrives.

A streaming job processes new files and returns its output table. Rerun it with the same ``out_dir`` to resume
where it left off. With a trigger ``interval`` such as ``"1 minute"``, it keeps running instead.
"""
