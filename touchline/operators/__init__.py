"""Attribution operators: DataFrame in, DataFrame out."""
