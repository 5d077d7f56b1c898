"""Streaming jobs over folders of arriving files.

Each job takes a session and a data folder. By default it works off the files that have arrived
and returns the stored result; with ``Schedule(follow=True)`` it keeps running.
"""
