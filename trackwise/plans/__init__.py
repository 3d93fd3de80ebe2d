"""Jobs over stored tables: each function takes a session and the folder
holding the tables and returns a DataFrame. Jobs that must persist their
result write it under the session's shared checkpoint folder and return
what they wrote, read back."""
