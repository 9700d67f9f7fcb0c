"""Column expressions and small helpers around them; nothing here shuffles or starts a job."""
