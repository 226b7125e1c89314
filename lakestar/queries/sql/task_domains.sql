-- The task tags that make up each domain.
SELECT domain_group, unnest(tasks) AS pipeline_tag
FROM (VALUES
    ('NLP', ['text-generation', 'text-classification', 'token-classification', 'question-answering', 'summarization',
        'translation', 'fill-mask', 'zero-shot-classification', 'sentence-similarity']),
    ('Computer Vision', ['image-classification', 'object-detection', 'image-segmentation', 'image-to-text',
        'text-to-image', 'depth-estimation']),
    ('Audio', ['automatic-speech-recognition', 'audio-classification', 'text-to-speech']),
    ('RL & Robotics', ['reinforcement-learning', 'robotics']),
    ('Tabular', ['tabular-classification', 'tabular-regression']),
    ('Embeddings', ['feature-extraction'])
) AS domains(domain_group, tasks)
