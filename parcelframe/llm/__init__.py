"""Operations of a training-data pipeline on text, pages and vectors, as Spark jobs."""
