"""Structured Streaming jobs: files arrive in a landing folder and are processed
incrementally; progress lives in a checkpoint folder so a restarted job resumes
without losing or repeating output."""
