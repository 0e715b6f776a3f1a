"""Jobs: each reads the stored tables below a root folder and returns or writes results."""
