"""Ready-made queries: each takes a session and a folder of Parquet tables and returns a DataFrame.

- ``exams``: pass report and its parts over ``exam_results`` and ``courses``.
- ``words``: word counts over ``text_files`` and ``stop_words``.
- ``feeds``: windowed word counts over the recorded ``word_feed`` topic.
- ``edits``: edit activity over the recorded ``edit_feed`` topic.
"""
