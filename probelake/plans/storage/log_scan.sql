SELECT file_path, target, seq, line FROM text_lines JOIN file_texts USING (file_path) WHERE source = 'file'
