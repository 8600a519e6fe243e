"""askroute: route questions to the experts most likely to answer them, on Spark.

The library is a set of DataFrame-in, DataFrame-out operators over five tables:

* ``expert_profiles``  (u_id, u_labels, u_profile_words, u_profile_chars)
* ``question_posts``   (q_id, q_label, q_words, q_chars, q_thumbs, q_answers, q_g_answers)
* ``invite_history``   (q_id, u_id, label)   -- one row per invitation sent
* ``invite_requests``  (q_id, u_id, request_set) -- pairs to score
* ``intake_lines``     raw text lines as they arrive in file drops

Sub-packages:

* ``sources``   -- parsing raw intake lines, LibSVM and CSV sinks, table loading
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- statistics, features, joins, ranking, metrics, embeddings, models
* ``plans``     -- end-to-end jobs that read tables from a folder and return a DataFrame
* ``streaming`` -- incremental intake and incrementally maintained statistics

No function creates a SparkSession; callers pass one in.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
