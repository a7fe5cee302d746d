"""Row-level logic, written as ``Column`` expressions that run inside the JVM."""
